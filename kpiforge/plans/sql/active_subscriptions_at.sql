WITH
@subscriptions_cleaned
SELECT * FROM s_clean
WHERE signup_date <= DATE '2024-12-31' AND (churn_date IS NULL OR churn_date > DATE '2024-12-31')
