WITH
@subscriptions_cleaned,
@survival_cohorts
SELECT * FROM s_survival
