WITH
@subscriptions_cleaned,
@subscription_months
SELECT month, opening, churned, CASE WHEN opening > 0 THEN churned / opening END AS logo_churn_rate
FROM s_ledger
