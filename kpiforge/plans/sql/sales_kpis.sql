WITH
@purchases_cleaned,
@rfm_scored,
cat AS (SELECT product_category, sum(revenue) AS rev FROM cleaned GROUP BY 1)
SELECT (SELECT sum(revenue) FROM cleaned) AS total_revenue,
       (SELECT count(DISTINCT order_id) FROM cleaned) AS total_orders,
       (SELECT sum(revenue) FROM cleaned) / (SELECT count(DISTINCT order_id) FROM cleaned) AS avg_order_value,
       (SELECT product_category FROM cat ORDER BY rev DESC, product_category LIMIT 1) AS top_category,
       (SELECT avg(CASE WHEN segment = 'Champions' THEN 1.0 ELSE 0.0 END) FROM rfm_segmented) AS champions_share,
       (SELECT count(*) FROM rfm_segmented WHERE segment = 'At Risk') AS at_risk_customers,
       (SELECT coalesce(sum(monetary), 0.0) FROM rfm_segmented WHERE segment = 'At Risk') AS at_risk_value
