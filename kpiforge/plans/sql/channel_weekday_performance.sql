WITH
@channel_spend_cleaned
, per AS (
  SELECT channel, CAST(year(date) AS INT) AS year, CAST(isodow(date) - 1 AS INT) AS weekday, count(DISTINCT date) AS days,
         sum(coalesce(spend, 0)) AS spend, CAST(sum(conversions) AS BIGINT) AS conversions, sum(revenue) AS revenue
  FROM c_clean GROUP BY ALL)
SELECT *, revenue / nullif(spend, 0) AS roas, revenue / days AS revenue_per_day,
       revenue / nullif(sum(revenue) OVER (PARTITION BY channel, year), 0) AS revenue_share
FROM per
