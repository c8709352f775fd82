s_cohorts AS (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, churn_date FROM s_clean),
s_offsets AS (
    SELECT c.cohort_month, CAST(k.k AS INTEGER) AS month_offset
    FROM (SELECT DISTINCT cohort_month FROM s_cohorts) c, range(0, 13) k(k)
    WHERE c.cohort_month + to_months(CAST(k.k AS INTEGER)) <= DATE '2024-12-01'),
s_survival AS (
    SELECT o.cohort_month, o.month_offset, count(*) AS cohort_size,
           count(*) FILTER (WHERE c.churn_date IS NULL
                            OR c.churn_date > last_day(o.cohort_month + to_months(o.month_offset))) / count(*) AS retained_pct
    FROM s_offsets o JOIN s_cohorts c ON o.cohort_month = c.cohort_month
    GROUP BY o.cohort_month, o.month_offset)
