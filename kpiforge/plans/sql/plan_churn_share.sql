WITH
@subscriptions_cleaned
SELECT plan, count(*) AS customers, avg(CASE WHEN is_churned THEN 1.0 ELSE 0.0 END) AS churn_share,
       (SELECT avg(CASE WHEN is_churned THEN 1.0 ELSE 0.0 END) FROM s_clean) AS overall_share
FROM s_clean GROUP BY plan
