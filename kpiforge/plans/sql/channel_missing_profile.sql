SELECT column_name, missing, missing / (SELECT count(*) FROM channel_spend) AS share
FROM (UNPIVOT (SELECT count(*) - count(date) AS date, count(*) - count(channel) AS channel,
                      count(*) - count(campaign_id) AS campaign_id, count(*) - count(spend) AS spend,
                      count(*) - count(impressions) AS impressions, count(*) - count(clicks) AS clicks,
                      count(*) - count(conversions) AS conversions, count(*) - count(revenue) AS revenue
               FROM channel_spend)
      ON COLUMNS(*) INTO NAME column_name VALUE missing)
