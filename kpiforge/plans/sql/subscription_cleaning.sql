WITH
@subscriptions_cleaned
SELECT * FROM s_clean
