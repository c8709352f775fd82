p_dedup AS (SELECT DISTINCT * FROM purchases),
p_screened AS (SELECT * FROM p_dedup WHERE quantity >= 0 AND product_category IS NOT NULL),
p_fences AS (
    SELECT product_category,
           quantile_cont(unit_price, 0.25) AS q1,
           quantile_cont(unit_price, 0.75) AS q3
    FROM p_screened GROUP BY product_category),
p_blanked AS (
    SELECT s.order_id, s.customer_id, s.order_date, s.product_category,
           CASE WHEN s.unit_price > f.q3 + 3 * (f.q3 - f.q1) THEN NULL ELSE s.unit_price END AS unit_price,
           s.quantity, s.discount_pct, s.ingested_at,
           coalesce(s.unit_price > f.q3 + 3 * (f.q3 - f.q1), false) AS outlier
    FROM p_screened s LEFT JOIN p_fences f ON s.product_category = f.product_category),
p_medians AS (
    SELECT product_category, quantile_cont(unit_price, 0.5) AS med
    FROM p_blanked GROUP BY product_category),
cleaned AS (
    SELECT b.order_id, b.customer_id, b.order_date, b.product_category,
           coalesce(b.unit_price, m.med) AS unit_price, b.quantity,
           coalesce(b.discount_pct, 0.0) AS discount_pct, b.ingested_at,
           coalesce(b.unit_price, m.med) * b.quantity * (1 - coalesce(b.discount_pct, 0.0)) AS revenue
    FROM p_blanked b LEFT JOIN p_medians m ON b.product_category = m.product_category)
