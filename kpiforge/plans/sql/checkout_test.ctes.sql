k AS (SELECT count(*) FILTER (WHERE arm = 'control') AS n1, count(*) FILTER (WHERE arm = 'treatment') AS n2,
             coalesce(sum(converted) FILTER (WHERE arm = 'control'), 0) AS x1,
             coalesce(sum(converted) FILTER (WHERE arm = 'treatment'), 0) AS x2
      FROM checkout_trial),
t AS (SELECT n1 AS n_control, n2 AS n_treatment, x1 / n1 AS p_control, x2 / n2 AS p_treatment,
             (x2 / n2 - x1 / n1) / sqrt(((x1 + x2) / (n1 + n2)) * (1 - (x1 + x2) / (n1 + n2)) * (1 / n1 + 1 / n2)) AS z,
             x2 / n2 - x1 / n1 AS lift,
             1.96 * sqrt((x1 / n1) * (1 - x1 / n1) / n1 + (x2 / n2) * (1 - x2 / n2) / n2) AS half_width
      FROM k),
@normal_tail
