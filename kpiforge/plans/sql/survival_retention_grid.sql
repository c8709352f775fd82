WITH
@subscriptions_cleaned,
@survival_cohorts,
first12 AS (SELECT DISTINCT cohort_month FROM s_cohorts ORDER BY cohort_month LIMIT 12)
SELECT f.cohort_month,
       max(retained_pct) FILTER (WHERE month_offset = 0) AS m0, max(retained_pct) FILTER (WHERE month_offset = 1) AS m1,
       max(retained_pct) FILTER (WHERE month_offset = 2) AS m2, max(retained_pct) FILTER (WHERE month_offset = 3) AS m3,
       max(retained_pct) FILTER (WHERE month_offset = 4) AS m4, max(retained_pct) FILTER (WHERE month_offset = 5) AS m5,
       max(retained_pct) FILTER (WHERE month_offset = 6) AS m6
FROM first12 f LEFT JOIN s_survival s ON f.cohort_month = s.cohort_month
GROUP BY f.cohort_month
