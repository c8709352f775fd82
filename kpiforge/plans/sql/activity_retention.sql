WITH
@purchases_cleaned,
j AS (
    SELECT c.customer_id, CAST(date_trunc('month', s.signup_date) AS DATE) AS cohort_month,
           CAST(12 * (year(c.order_date) - year(s.signup_date)) + month(c.order_date) - month(s.signup_date) AS INTEGER) AS month_offset
    FROM cleaned c JOIN shoppers s ON c.customer_id = s.customer_id),
cells AS (SELECT cohort_month, month_offset, count(DISTINCT customer_id) AS buyers FROM j GROUP BY 1, 2),
base AS (SELECT cohort_month, buyers AS base_buyers FROM cells WHERE month_offset = (SELECT min(month_offset) FROM j))
SELECT c.cohort_month, c.month_offset, c.buyers, c.buyers / b.base_buyers AS retention
FROM cells c LEFT JOIN base b ON c.cohort_month = b.cohort_month
