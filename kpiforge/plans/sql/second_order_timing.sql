WITH
@purchases_cleaned
, dated AS (SELECT customer_id, order_id, min(order_date) AS day FROM cleaned GROUP BY ALL)
, numbered AS (SELECT customer_id, CAST(day AS DATE) AS day, row_number() OVER (PARTITION BY customer_id ORDER BY day, order_id) AS k FROM dated)
, gaps AS (SELECT customer_id, max(day) FILTER (k = 2) - max(day) FILTER (k = 1) AS gap FROM numbered WHERE k <= 2 GROUP BY 1)
, blocks AS (SELECT CAST(gap // 30 AS INT) AS block, count(*) AS customers FROM gaps GROUP BY 1)
SELECT block, customers, customers / sum(customers) OVER () AS share,
       CASE WHEN block IS NOT NULL THEN sum(customers) OVER (ORDER BY block NULLS LAST) / sum(customers) OVER () END AS cumulative_share
FROM blocks
