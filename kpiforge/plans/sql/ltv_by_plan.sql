WITH
@subscriptions_cleaned,
e AS (SELECT plan, is_churned, mrr,
             greatest(1, 12 * (year(coalesce(churn_date, DATE '2024-12-31')) - year(signup_date))
                         + month(coalesce(churn_date, DATE '2024-12-31')) - month(signup_date)) AS months
      FROM s_clean),
p AS (SELECT plan, avg(mrr) AS avg_mrr, count(*) FILTER (WHERE is_churned) / sum(months) AS monthly_churn_rate
      FROM e GROUP BY plan),
l AS (SELECT *, CASE WHEN monthly_churn_rate > 0 THEN 1 / monthly_churn_rate END AS avg_lifetime_months,
             CASE WHEN monthly_churn_rate > 0 THEN avg_mrr / monthly_churn_rate END AS estimated_ltv FROM p)
SELECT *, CAST(row_number() OVER (ORDER BY estimated_ltv DESC NULLS LAST, plan) AS INTEGER) AS ltv_rank FROM l
