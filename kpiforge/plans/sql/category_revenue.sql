WITH
@purchases_cleaned,
per AS (SELECT product_category, sum(revenue) AS revenue FROM cleaned GROUP BY 1)
SELECT product_category, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, product_category) AS INTEGER) AS rank,
       revenue / sum(revenue) OVER () AS share
FROM per
