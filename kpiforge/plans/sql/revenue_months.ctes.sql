h_settled AS (
    SELECT customer_id, CAST(date_trunc('month', month) AS DATE) AS m,
           arg_max(mrr, (revision, -mrr)) AS mrr
    FROM mrr_history GROUP BY ALL),
h_months AS (
    SELECT CAST(g.m AS DATE) AS m
    FROM generate_series(CAST((SELECT min(m) FROM h_settled) AS TIMESTAMP),
                         CAST((SELECT max(m) FROM h_settled) AS TIMESTAMP), INTERVAL 1 MONTH) g(m)),
h_customers AS (
    SELECT customer_id, min(CASE WHEN mrr > 0 THEN m END) AS first_month FROM h_settled GROUP BY customer_id),
h_grid AS (
    SELECT c.customer_id, c.first_month, m.m, coalesce(h.mrr, 0) AS b,
           coalesce(lag(coalesce(h.mrr, 0)) OVER (PARTITION BY c.customer_id ORDER BY m.m), 0) AS a
    FROM h_customers c CROSS JOIN h_months m LEFT JOIN h_settled h ON h.customer_id = c.customer_id AND h.m = m.m)
