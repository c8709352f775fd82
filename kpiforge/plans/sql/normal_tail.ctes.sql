n_grid AS (SELECT (i + 0.5) / 200000.0 AS u FROM range(200000) r(i)),
n_tail AS (
    -- Two-sided standard normal tail: the density integrated from |z| to infinity after mapping
    -- [0, 1) onto it with x = |z| + u / (1 - u).
    SELECT least(1.0, 2 * sum(exp(-power(abs(t.z) + g.u / (1 - g.u), 2) / 2) / sqrt(2 * pi())
                 / power(1 - g.u, 2)) / 200000.0) AS p_value
    FROM t CROSS JOIN n_grid g)
