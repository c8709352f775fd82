WITH
@subscriptions_cleaned,
@revenue_months,
ends AS (
    SELECT CAST(g.m AS DATE) AS m, CAST(last_day(g.m) AS DATE) AS t
    FROM generate_series(CAST(date_trunc('month', least((SELECT min(signup_date) FROM s_clean), (SELECT min(m) FROM h_settled)))
                              AS TIMESTAMP), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) g(m)),
subscribed AS (
    SELECT DISTINCT s.customer_id, e.m FROM s_clean s JOIN ends e
      ON s.signup_date <= e.t AND (s.churn_date IS NULL OR s.churn_date > e.t)),
billed AS (SELECT customer_id, m, mrr FROM h_settled WHERE mrr > 0 AND m <= DATE '2024-12-01'),
both_sides AS (
    SELECT coalesce(s.customer_id, b.customer_id) AS customer_id, coalesce(s.m, b.m) AS m, b.mrr,
           CASE WHEN b.m IS NULL THEN 'not billed' WHEN s.m IS NULL THEN 'not subscribed' END AS issue
    FROM subscribed s FULL JOIN billed b ON s.customer_id = b.customer_id AND s.m = b.m),
starts AS (
    SELECT *, CASE WHEN lag(m) OVER own = m - INTERVAL 1 MONTH AND lag(issue) OVER own = issue THEN 0 ELSE 1 END AS fresh
    FROM both_sides WINDOW own AS (PARTITION BY customer_id ORDER BY m)),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY customer_id ORDER BY m) AS run FROM starts),
gaps AS (
    SELECT customer_id, issue, min(m) AS low, max(m) AS high, CAST(count(*) AS INTEGER) AS months, sum(mrr) AS billed
    FROM runs WHERE issue IS NOT NULL GROUP BY customer_id, issue, run)
SELECT g.customer_id, CAST(last_day(g.low) AS DATE) AS first_month, CAST(last_day(g.high) AS DATE) AS last_month, g.issue,
       g.months, CASE WHEN g.issue = 'not subscribed' THEN g.billed
                      ELSE g.months * (SELECT arg_max(b.mrr, b.m) FROM billed b WHERE b.customer_id = g.customer_id AND b.m < g.low)
                 END AS amount
FROM gaps g
