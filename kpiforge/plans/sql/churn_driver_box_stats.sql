WITH
@subscriptions_cleaned,
v AS (SELECT 'avg_logins_per_month' AS variable, is_churned, avg_logins_per_month AS value FROM s_clean
      UNION ALL SELECT 'support_tickets_opened', is_churned, support_tickets_opened FROM s_clean
      UNION ALL SELECT 'nps_score', is_churned, nps_score FROM s_clean),
q AS (SELECT variable, is_churned, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
      FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT q.variable, q.is_churned, count(*) AS n, q.q1, q.median, q.q3,
       min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM v JOIN q ON v.variable = q.variable AND v.is_churned IS NOT DISTINCT FROM q.is_churned
WHERE v.value IS NOT NULL
GROUP BY q.variable, q.is_churned, q.q1, q.median, q.q3
