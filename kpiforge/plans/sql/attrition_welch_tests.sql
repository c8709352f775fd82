WITH
@employees_cleaned,
vals AS (
    SELECT attrition = 'Yes' AS g, 'job_satisfaction' AS variable, job_satisfaction AS value FROM e_clean
    UNION ALL SELECT attrition = 'Yes', 'work_life_balance', work_life_balance FROM e_clean
    UNION ALL SELECT attrition = 'Yes', 'monthly_income', monthly_income FROM e_clean
    UNION ALL SELECT attrition = 'Yes', 'years_since_last_promotion', years_since_last_promotion FROM e_clean
    UNION ALL SELECT attrition = 'Yes', 'distance_from_home_km', distance_from_home_km FROM e_clean
    UNION ALL SELECT attrition = 'Yes', 'years_at_company', years_at_company FROM e_clean),
s AS (
    SELECT variable,
           avg(value) FILTER (WHERE g) AS m1, avg(value) FILTER (WHERE NOT g) AS m0,
           var_samp(value) FILTER (WHERE g) / count(value) FILTER (WHERE g) AS a,
           var_samp(value) FILTER (WHERE NOT g) / count(value) FILTER (WHERE NOT g) AS b,
           count(value) FILTER (WHERE g) AS n1, count(value) FILTER (WHERE NOT g) AS n0
    FROM vals WHERE value IS NOT NULL AND g IS NOT NULL GROUP BY variable),
t AS (
    SELECT variable, m1 AS mean_attrition_yes, m0 AS mean_attrition_no, (m1 - m0) / sqrt(a + b) AS t_stat,
           (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n0 - 1)) AS dof
    FROM s),
@student_t_tail
SELECT t.*, p.p_value, p.p_value < 0.05 AS significant
FROM t JOIN t_tail p ON t.variable = p.variable
