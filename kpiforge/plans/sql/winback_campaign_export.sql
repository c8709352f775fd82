WITH
@purchases_cleaned,
@rfm_scored,
@shoppers_standardized
SELECT r.customer_id, nullif(s.country, '') AS country, nullif(s.acquisition_channel, '') AS acquisition_channel,
       r.recency, r.frequency, r.monetary,
       CASE WHEN CAST(('0x' || substr(md5('42|winback|' || r.customer_id), 1, 8)) AS BIGINT) < 2147483648
            THEN 'control' ELSE 'treatment' END AS campaign_group
FROM rfm_segmented r JOIN shoppers_std s ON r.customer_id = s.customer_id
WHERE r.segment = 'At Risk'
