WITH
@purchases_cleaned,
@rfm_scored,
per AS (SELECT segment, count(*) AS customers, avg(monetary) AS avg_monetary, sum(monetary) AS total_monetary
        FROM rfm_segmented GROUP BY segment)
SELECT *, CAST(row_number() OVER (ORDER BY total_monetary DESC, segment) AS INTEGER) AS revenue_rank FROM per
