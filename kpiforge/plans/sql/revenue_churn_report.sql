WITH
@revenue_months,
sums AS (
    SELECT m, sum(a) AS opening_mrr,
           sum(CASE WHEN a = 0 AND m = first_month THEN b ELSE 0 END) AS new_mrr,
           sum(CASE WHEN a = 0 AND m > first_month THEN b ELSE 0 END) AS reactivated_mrr,
           sum(CASE WHEN b > a AND a > 0 THEN b - a ELSE 0 END) AS expansion_mrr,
           sum(CASE WHEN a > b AND b > 0 THEN a - b ELSE 0 END) AS contraction_mrr,
           sum(CASE WHEN b = 0 THEN a ELSE 0 END) AS churned_mrr,
           sum(b) AS closing_mrr,
           count(*) FILTER (a > 0 AND b = 0) AS gone, count(*) FILTER (a > 0) AS opened
    FROM h_grid GROUP BY m)
SELECT CAST(last_day(m) AS DATE) AS month, opening_mrr, new_mrr, reactivated_mrr, expansion_mrr, contraction_mrr,
       churned_mrr, closing_mrr,
       CASE WHEN opened > 0 THEN (contraction_mrr + churned_mrr) / opening_mrr END AS revenue_churn_rate,
       CASE WHEN opened > 0 THEN (closing_mrr - new_mrr - reactivated_mrr) / opening_mrr END AS net_revenue_retention,
       CASE WHEN opened > 0 THEN gone / opened END AS customer_churn_rate
FROM sums
