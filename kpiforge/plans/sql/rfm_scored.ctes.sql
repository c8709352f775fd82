rfm AS (
    SELECT customer_id,
           CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM cleaned) + 1) AS INTEGER) AS recency,
           CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
           sum(revenue) AS monetary
    FROM cleaned GROUP BY customer_id),
rfm_edges AS (
    SELECT quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS r,
           quantile_cont(monetary, [0.25, 0.5, 0.75]) AS m,
           count(*) AS n
    FROM rfm),
rfm_ranked AS (
    SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS rnk FROM rfm),
rfm_scored AS (
    SELECT k.customer_id, k.recency, k.frequency, k.monetary,
           CAST(5 - (1 + (k.recency > e.r[1])::INT + (k.recency > e.r[2])::INT + (k.recency > e.r[3])::INT) AS INTEGER) AS r_score,
           CAST(1 + (k.rnk > 1 + (e.n - 1) * 0.25)::INT + (k.rnk > 1 + (e.n - 1) * 0.5)::INT
                  + (k.rnk > 1 + (e.n - 1) * 0.75)::INT AS INTEGER) AS f_score,
           CAST(1 + (k.monetary > e.m[1])::INT + (k.monetary > e.m[2])::INT + (k.monetary > e.m[3])::INT AS INTEGER) AS m_score
    FROM rfm_ranked k CROSS JOIN rfm_edges e),
rfm_segmented AS (
    SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
           CASE WHEN r_score + f_score + m_score >= 10 THEN 'Champions'
                WHEN r_score + f_score + m_score >= 8 THEN 'Loyal Customers'
                WHEN r_score <= 2 AND f_score >= 3 THEN 'At Risk'
                WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost / Churned'
                ELSE 'Potential Loyalist' END AS segment
    FROM rfm_scored)
