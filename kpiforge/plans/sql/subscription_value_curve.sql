WITH
@subscriptions_cleaned,
e AS (SELECT plan, mrr, coalesce(churn_date <= DATE '2024-12-31', false) AS churned,
             greatest(1, datediff('month', signup_date, least(coalesce(churn_date, DATE '2024-12-31'), DATE '2024-12-31'))) AS tenure
      FROM s_clean),
months AS (SELECT p.plan, p.mean_mrr, CAST(r.m AS INTEGER) AS month
           FROM (SELECT plan, avg(mrr) AS mean_mrr, max(tenure) AS longest FROM e GROUP BY plan) p, range(1, 1000) r(m)
           WHERE r.m <= p.longest),
risk AS (SELECT m.plan, m.month, m.mean_mrr, count(*) AS at_risk, count(*) FILTER (WHERE e.tenure = m.month AND e.churned) AS churned
         FROM months m JOIN e ON e.plan = m.plan AND e.tenure >= m.month GROUP BY ALL),
s AS (SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan ORDER BY month) AS survival FROM risk)
SELECT plan, month, at_risk, churned, survival,
       mean_mrr * (1 + coalesce(sum(survival) OVER (PARTITION BY plan ORDER BY month
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS cumulative_value
FROM s
