SELECT customer_id, count(*) AS rows, min(order_date) AS first_order, max(order_date) AS last_order
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = p.customer_id)
GROUP BY customer_id
