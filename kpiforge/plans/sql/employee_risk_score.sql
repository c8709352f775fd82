WITH r AS (
    SELECT employee_id,
           1.3 * coalesce(job_satisfaction <= 2, false)::INT + 1.0 * coalesce(work_life_balance <= 2, false)::INT
           + 1.1 * coalesce(overtime = 'Yes', false)::INT + 0.9 * coalesce(years_since_last_promotion >= 5, false)::INT
           + 0.6 * coalesce(distance_from_home_km >= 20, false)::INT
           + 0.8 * coalesce(monthly_income < 0.7 * (SELECT quantile_cont(monthly_income, 0.5) FROM employees), false)::INT
           + 0.7 * coalesce(years_at_company <= 1, false)::INT - 0.5 * coalesce(job_level >= 4, false)::INT AS risk
    FROM employees)
SELECT employee_id, risk,
       CASE WHEN max(risk) OVER () = min(risk) OVER () THEN NULL
            ELSE 0.05 + 0.55 * (risk - min(risk) OVER ()) / (max(risk) OVER () - min(risk) OVER ()) END AS probability
FROM r
