WITH f AS (
    SELECT order_id, customer_id, order_date, product_category,
           CASE WHEN CAST(('0x' || substr(md5('42|price|' || order_id), 1, 8)) AS BIGINT) < 0.004 * 4294967296
                THEN unit_price * 100 ELSE unit_price END AS unit_price,
           CASE WHEN CAST(('0x' || substr(md5('42|qty|' || order_id), 1, 8)) AS BIGINT) < 0.003 * 4294967296
                THEN -quantity ELSE quantity END AS quantity,
           CASE WHEN CAST(('0x' || substr(md5('42|disc|' || order_id), 1, 8)) AS BIGINT) < 0.03 * 4294967296
                THEN NULL ELSE discount_pct END AS discount_pct,
           ingested_at
    FROM purchases)
SELECT * FROM f
UNION ALL
SELECT * FROM f WHERE CAST(('0x' || substr(md5('42|dup|' || order_id), 1, 8)) AS BIGINT) < 0.015 * 4294967296
