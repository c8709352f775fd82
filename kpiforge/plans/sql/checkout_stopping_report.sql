WITH
days AS (SELECT DISTINCT CAST(assigned_at AS DATE) AS day FROM checkout_trial WHERE arm IN ('control', 'treatment')),
k AS (SELECT d.day, count(*) FILTER (WHERE arm = 'control') AS n1, count(*) FILTER (WHERE arm = 'treatment') AS n2,
             coalesce(sum(converted) FILTER (WHERE arm = 'control'), 0) AS x1,
             coalesce(sum(converted) FILTER (WHERE arm = 'treatment'), 0) AS x2
      FROM days d JOIN checkout_trial c ON CAST(c.assigned_at AS DATE) <= d.day GROUP BY d.day),
t AS (SELECT *, CASE WHEN n1 > 0 AND n2 > 0 AND x1 + x2 > 0 AND x1 + x2 < n1 + n2 THEN
                (x2 / n2 - x1 / n1) / sqrt(((x1 + x2) / (n1 + n2)) * (1 - (x1 + x2) / (n1 + n2)) * (1 / n1 + 1 / n2)) END AS z
      FROM k),
grid AS (SELECT (i + 0.5) / 20000.0 AS u FROM range(20000) r(i)),
-- The density integrated from |z| to infinity after mapping [0, 1) onto it with x = |z| + u / (1 - u).
tails AS (SELECT day, least(1.0, 2 * sum(exp(-power(abs(z) + u / (1 - u), 2) / 2) / sqrt(2 * pi()) / power(1 - u, 2)) / 20000.0) AS p_value
          FROM t CROSS JOIN grid WHERE z IS NOT NULL GROUP BY day),
plan AS (SELECT CAST(ceil(power(1.96 + 0.8416, 2) * (0.086 * 0.914 + 0.101 * 0.899) / power(0.101 - 0.086, 2)) AS BIGINT) AS planned_users),
f AS (SELECT min(day) AS final_day FROM t, plan WHERE least(n1, n2) >= planned_users)
SELECT t.day, n1 AS n_control, n2 AS n_treatment, z, p_value, p_value < 0.05 AS significant, planned_users,
       CASE WHEN final_day IS NULL OR t.day < final_day THEN 'early' WHEN t.day = final_day THEN 'final' ELSE 'late' END AS readout
FROM t LEFT JOIN tails ON t.day = tails.day CROSS JOIN plan CROSS JOIN f
