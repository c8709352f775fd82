WITH
@revenue_months,
cells AS (
    SELECT first_month AS cohort_month, CAST(date_diff('month', first_month, m) AS INTEGER) AS month_offset,
           count(*) FILTER (b > 0) AS customers, sum(b) AS mrr
    FROM h_grid WHERE first_month IS NOT NULL AND m >= first_month GROUP BY ALL)
SELECT c.cohort_month, c.month_offset, c.customers, c.mrr, c.customers / f.customers AS customer_retention,
       c.mrr / f.mrr AS revenue_retention
FROM cells c JOIN cells f ON f.cohort_month = c.cohort_month AND f.month_offset = 0
