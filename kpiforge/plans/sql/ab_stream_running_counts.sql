WITH c AS (SELECT arm, CAST(assigned_at AS DATE) AS day, count(*) AS users, CAST(sum(converted) AS BIGINT) AS conversions
           FROM checkout_trial GROUP BY 1, 2)
SELECT *, sum(users) OVER (PARTITION BY arm ORDER BY day) AS cum_users,
       sum(conversions) OVER (PARTITION BY arm ORDER BY day) AS cum_conversions
FROM c
