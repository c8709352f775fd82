WITH
@subscriptions_cleaned,
renewals AS (
    SELECT CAST(signup_date + to_months(CAST(k AS INTEGER)) AS DATE) AS renewal_date, mrr, churn_date
    FROM s_clean, range(1, 200) r(k)
    WHERE signup_date <= DATE '2024-12-31' AND (churn_date IS NULL OR churn_date > DATE '2024-12-31'))
SELECT renewal_date, count(*) AS renewals, sum(mrr) AS mrr_due
FROM renewals
WHERE renewal_date > DATE '2024-12-31' AND renewal_date <= DATE '2025-03-31'
  AND (churn_date IS NULL OR churn_date > renewal_date)
GROUP BY renewal_date
