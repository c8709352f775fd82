c_dedup AS (SELECT DISTINCT * FROM channel_spend),
c_medians AS (SELECT channel, quantile_cont(spend, 0.5) AS med FROM c_dedup GROUP BY channel),
c_clean AS (
    SELECT d.date, d.channel, d.campaign_id, coalesce(d.spend, m.med) AS spend, d.impressions, d.clicks,
           d.conversions, d.revenue
    FROM c_dedup d LEFT JOIN c_medians m ON d.channel IS NOT DISTINCT FROM m.channel),
c_summary AS (
    SELECT channel, sum(spend) AS total_spend, CAST(sum(conversions) AS BIGINT) AS total_conversions,
           sum(revenue) AS total_revenue,
           CASE WHEN sum(conversions) <> 0 THEN sum(spend) / sum(conversions) END AS cac,
           CASE WHEN sum(spend) <> 0 THEN sum(revenue) / sum(spend) END AS roas
    FROM c_clean GROUP BY channel),
c_ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY roas DESC NULLS LAST, channel) AS INTEGER) AS roas_rank,
           coalesce(roas >= 1, false) AS break_even
    FROM c_summary)
