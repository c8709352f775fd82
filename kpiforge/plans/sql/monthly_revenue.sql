WITH
@purchases_cleaned
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue) AS revenue,
       count(DISTINCT order_id) AS orders
FROM cleaned GROUP BY 1
