SELECT date, channel, sum(coalesce(spend, 0.0)) AS spend, sum(impressions) AS impressions, sum(clicks) AS clicks,
       sum(conversions) AS conversions, sum(revenue) AS revenue, count(*) AS rows
FROM (SELECT DISTINCT * FROM channel_spend) GROUP BY date, channel
