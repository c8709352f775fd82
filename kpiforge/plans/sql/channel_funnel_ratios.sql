WITH
@channel_spend_cleaned
SELECT *, CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr,
       CASE WHEN clicks <> 0 THEN conversions / clicks END AS cvr,
       CASE WHEN conversions <> 0 THEN spend / conversions END AS cac,
       CASE WHEN spend <> 0 THEN revenue / spend END AS roas
FROM c_clean
