WITH
@subscriptions_cleaned
SELECT column_name, missing, missing / (SELECT count(*) FROM s_clean) AS share
FROM (UNPIVOT (SELECT count(*) - count(customer_id) AS customer_id, count(*) - count(signup_date) AS signup_date,
                      count(*) - count(plan) AS plan, count(*) - count(acquisition_channel) AS acquisition_channel,
                      count(*) - count(mrr) AS mrr, count(*) - count(avg_logins_per_month) AS avg_logins_per_month,
                      count(*) - count(support_tickets_opened) AS support_tickets_opened,
                      count(*) - count(nps_score) AS nps_score, count(*) - count(churn_date) AS churn_date,
                      count(*) - count(is_churned) AS is_churned
               FROM s_clean)
      ON COLUMNS(*) INTO NAME column_name VALUE missing)
