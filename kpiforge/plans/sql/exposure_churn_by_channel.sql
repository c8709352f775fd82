WITH
@subscriptions_cleaned,
e AS (SELECT acquisition_channel, is_churned,
             greatest(1, 12 * (year(coalesce(churn_date, DATE '2024-12-31')) - year(signup_date))
                         + month(coalesce(churn_date, DATE '2024-12-31')) - month(signup_date)) AS months
      FROM s_clean)
SELECT acquisition_channel, count(*) FILTER (WHERE is_churned) AS churned, CAST(sum(months) AS BIGINT) AS exposure_months,
       count(*) FILTER (WHERE is_churned) / sum(months) AS monthly_churn_rate
FROM e GROUP BY acquisition_channel
