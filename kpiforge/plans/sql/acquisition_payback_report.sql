WITH
@purchases_cleaned,
@channel_spend_cleaned,
costs AS (SELECT channel, CAST(date_trunc('month', date) AS DATE) AS cohort_month, coalesce(sum(spend), 0) AS ad_spend
          FROM c_clean GROUP BY 1, 2),
cohorts AS (SELECT acquisition_channel AS channel, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
                   count(*) AS shoppers
            FROM shoppers GROUP BY 1, 2),
cells AS (SELECT c.*, k.ad_spend, CAST(r.i AS INTEGER) AS month_offset
          FROM cohorts c JOIN costs k USING (channel, cohort_month), range(0, 600) r(i)
          WHERE c.cohort_month + to_months(CAST(r.i AS INTEGER)) <= (SELECT max(order_date) FROM cleaned)),
earned AS (SELECT s.acquisition_channel AS channel, CAST(date_trunc('month', s.signup_date) AS DATE) AS cohort_month,
                  date_trunc('month', o.order_date) AS month, sum(o.revenue) AS revenue
           FROM cleaned o JOIN shoppers s USING (customer_id) GROUP BY 1, 2, 3),
totals AS (SELECT c.channel, c.cohort_month, c.month_offset, c.shoppers, c.ad_spend,
                  coalesce(sum(e.revenue), 0) AS cumulative_revenue
           FROM cells c LEFT JOIN earned e ON e.channel = c.channel AND e.cohort_month = c.cohort_month
                AND e.month <= c.cohort_month + to_months(c.month_offset)
           GROUP BY ALL)
SELECT *, CASE WHEN ad_spend <> 0 THEN cumulative_revenue / ad_spend END AS payback,
       cumulative_revenue >= ad_spend AS paid_back
FROM totals
