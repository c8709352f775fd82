s_months AS (
    SELECT CAST(g.m AS DATE) AS m, CAST(last_day(g.m) AS DATE) AS t
    FROM generate_series(CAST(date_trunc('month', (SELECT min(signup_date) FROM s_clean)) AS TIMESTAMP),
                         TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) g(m)),
s_active AS (
    SELECT mo.m, mo.t, count(s.signup_date) AS active, coalesce(sum(s.mrr), 0.0) AS mrr
    FROM s_months mo LEFT JOIN s_clean s
      ON s.signup_date <= mo.t AND (s.churn_date IS NULL OR s.churn_date > mo.t)
    GROUP BY mo.m, mo.t),
s_churns AS (
    SELECT CAST(date_trunc('month', churn_date) AS DATE) AS m, count(*) AS n
    FROM s_clean WHERE churn_date IS NOT NULL GROUP BY 1),
s_ledger AS (
    SELECT a.t AS month, a.active AS active_customers, a.mrr, coalesce(c.n, 0) AS churned,
           coalesce(lag(a.active) OVER (ORDER BY a.m), 0) AS opening
    FROM s_active a LEFT JOIN s_churns c ON a.m = c.m)
