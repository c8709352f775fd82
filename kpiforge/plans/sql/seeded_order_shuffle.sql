SELECT *, row_number() OVER (
    ORDER BY CAST(('0x' || substr(md5('42|shuffle|' || order_id), 1, 8)) AS BIGINT), order_id NULLS FIRST,
             ingested_at NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST, order_date NULLS FIRST,
             product_category NULLS FIRST, quantity NULLS FIRST, discount_pct NULLS FIRST) AS position
FROM purchases
