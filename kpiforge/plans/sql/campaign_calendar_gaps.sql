WITH spans AS (SELECT campaign_id, min(channel) AS channel, min(date) AS a, max(date) AS b
               FROM channel_spend GROUP BY campaign_id),
days AS (SELECT s.campaign_id, s.channel, CAST(g.d AS DATE) AS date
         FROM spans s, generate_series(CAST(s.a AS TIMESTAMP), CAST(s.b AS TIMESTAMP), INTERVAL 1 DAY) g(d))
SELECT * FROM days d
WHERE NOT EXISTS (SELECT 1 FROM channel_spend c WHERE c.campaign_id = d.campaign_id AND c.date = d.date)
