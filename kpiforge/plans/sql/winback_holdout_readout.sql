WITH
purchases AS (SELECT * FROM main.purchases WHERE ingested_at < TIMESTAMP '2024-10-01'),
@purchases_cleaned,
@rfm_scored,
again AS (
    SELECT DISTINCT customer_id FROM main.purchases
    WHERE quantity >= 0 AND product_category IS NOT NULL AND order_date >= DATE '2024-10-01' AND order_date < DATE '2024-12-30'),
-- The customers take the place of the users of the checkout test.
checkout_trial AS (
    SELECT CASE WHEN CAST(('0x' || substr(md5('42|winback|' || r.customer_id), 1, 8)) AS BIGINT) < 2147483648
                THEN 'control' ELSE 'treatment' END AS arm,
           CASE WHEN r.customer_id IN (SELECT customer_id FROM again) THEN 1 ELSE 0 END AS converted
    FROM rfm_segmented r JOIN shoppers s ON r.customer_id = s.customer_id
    WHERE r.segment = 'At Risk'),
@checkout_test
SELECT n_control, n_treatment, p_control, p_treatment, lift, lift - half_width AS ci_low, lift + half_width AS ci_high,
       z, p_value, p_value < 0.05 AS significant
FROM t CROSS JOIN n_tail
