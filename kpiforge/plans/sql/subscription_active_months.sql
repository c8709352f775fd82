WITH
@subscriptions_cleaned,
@subscription_months
SELECT s.customer_id, s.plan, s.mrr, mo.t AS month
FROM s_clean s JOIN s_months mo
  ON s.signup_date <= mo.t AND (s.churn_date IS NULL OR s.churn_date > mo.t)
