WITH
@purchases_cleaned,
@shoppers_standardized
SELECT CAST(date_trunc('month', c.order_date) AS DATE) AS month, c.product_category, s.country,
       sum(c.revenue) AS revenue, count(DISTINCT c.order_id) AS orders, count(DISTINCT c.customer_id) AS customers
FROM cleaned c LEFT JOIN shoppers_std s ON c.customer_id = s.customer_id
GROUP BY 1, 2, 3
