t_grid AS (SELECT (i + 0.5) / 200000.0 AS u FROM range(200000) r(i)),
t_tail AS (
    -- Two-sided Student t tail: the density, normalised with lgamma, integrated from |t| to infinity
    -- after mapping [0, 1) onto [|t|, infinity) with x = |t| + u / (1 - u).
    SELECT t.variable,
           least(1.0, 2 * sum(exp(lgamma((t.dof + 1) / 2) - lgamma(t.dof / 2) - 0.5 * ln(t.dof * pi())
                      - (t.dof + 1) / 2 * ln(1 + power(abs(t.t_stat) + g.u / (1 - g.u), 2) / t.dof))
                  / power(1 - g.u, 2)) / 200000.0) AS p_value
    FROM t CROSS JOIN t_grid g GROUP BY t.variable)
