s_clean AS (
    SELECT min(customer_id) AS customer_id, signup_date, plan, acquisition_channel, mrr, avg_logins_per_month,
           support_tickets_opened, nps_score, churn_date, is_churned
    FROM plan_subscriptions GROUP BY ALL)
