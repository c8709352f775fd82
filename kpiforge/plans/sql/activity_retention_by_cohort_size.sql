WITH
@purchases_cleaned,
j AS (
    SELECT c.customer_id, CAST(date_trunc('month', s.signup_date) AS DATE) AS cohort_month,
           CAST(12 * (year(c.order_date) - year(s.signup_date)) + month(c.order_date) - month(s.signup_date) AS INTEGER) AS month_offset
    FROM cleaned c JOIN shoppers s ON c.customer_id = s.customer_id),
cells AS (SELECT cohort_month, month_offset, count(DISTINCT customer_id) AS buyers FROM j GROUP BY 1, 2),
sizes AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS cohort_size FROM shoppers GROUP BY 1)
SELECT c.cohort_month, c.month_offset, c.buyers, z.cohort_size, c.buyers / z.cohort_size AS retention
FROM cells c LEFT JOIN sizes z ON c.cohort_month = z.cohort_month
