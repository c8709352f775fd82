WITH
@purchases_cleaned,
@shoppers_standardized
SELECT s.acquisition_channel, s.country, sum(c.revenue) AS revenue, count(DISTINCT c.order_id) AS orders,
       count(DISTINCT c.customer_id) AS buyers
FROM cleaned c JOIN shoppers_std s ON c.customer_id = s.customer_id
GROUP BY 1, 2
