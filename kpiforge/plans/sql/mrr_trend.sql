WITH
@subscriptions_cleaned,
@subscription_months
SELECT month, active_customers, mrr,
       CASE WHEN opening > 0 THEN churned / opening END AS logo_churn_rate
FROM s_ledger
