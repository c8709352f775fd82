SELECT customer_id, signup_date, plan, acquisition_channel, mrr, avg_logins_per_month, support_tickets_opened,
       nps_score, CASE WHEN churn_date > DATE '2024-12-31' THEN NULL ELSE churn_date END AS churn_date,
       CASE WHEN churn_date > DATE '2024-12-31' THEN NULL ELSE churn_date END IS NOT NULL AS is_churned
FROM plan_subscriptions
