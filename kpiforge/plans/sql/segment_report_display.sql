WITH
@purchases_cleaned,
@rfm_scored,
per AS (SELECT segment, count(*) AS customers, avg(monetary) AS avg_monetary, sum(monetary) AS total_monetary
        FROM rfm_segmented GROUP BY segment)
SELECT segment, format('{:,}', customers) AS customers_text, '£' || format('{:,.0f}', total_monetary) AS total_text,
       '£' || format('{:,.2f}', avg_monetary) AS avg_text,
       format('{:.1f}', 100.0 * customers / sum(customers) OVER ()) || '%' AS share_text
FROM per
