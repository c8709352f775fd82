c_grid AS (SELECT (i + 0.5) / 200000.0 AS u FROM range(200000) r(i)),
chi_tail AS (
    -- Chi-square upper tail: the density, normalised with lgamma, integrated from the statistic
    -- to infinity after mapping [0, 1) onto it with s = chi2 + u / (1 - u).
    SELECT t.variable,
           CASE WHEN t.dof = 0 OR t.chi2 <= 0 THEN 1.0 ELSE least(1.0, sum(exp(
               (t.dof / 2.0 - 1) * ln(t.chi2 + g.u / (1 - g.u)) - (t.chi2 + g.u / (1 - g.u)) / 2
               - (t.dof / 2.0) * ln(2) - lgamma(t.dof / 2.0)) / power(1 - g.u, 2)) / 200000.0) END AS p_value
    FROM t CROSS JOIN c_grid g GROUP BY t.variable, t.dof, t.chi2)
