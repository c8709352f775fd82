SELECT arm, count(user_id) AS users, CAST(sum(converted) AS BIGINT) AS conversions, avg(converted) AS conversion_rate
FROM checkout_trial GROUP BY arm
