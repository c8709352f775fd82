WITH
@subscriptions_cleaned,
@subscription_months
SELECT (SELECT mrr FROM s_ledger WHERE month = DATE '2024-12-31') AS current_mrr,
       (SELECT avg(CASE WHEN opening > 0 THEN churned / opening END) FROM s_ledger) AS avg_logo_churn,
       (SELECT avg(CASE WHEN is_churned THEN 1.0 ELSE 0.0 END) FROM s_clean) AS overall_churn_share
