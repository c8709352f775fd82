e_dedup AS (
    SELECT min(employee_id) AS employee_id, age, department, job_level, monthly_income, years_at_company,
           years_since_last_promotion, distance_from_home_km, overtime, job_satisfaction, work_life_balance,
           environment_satisfaction, performance_rating, training_times_last_year, attrition
    FROM employees
    GROUP BY ALL),
e_clean AS (
    SELECT employee_id, age, department, job_level, monthly_income, years_at_company, years_since_last_promotion,
           coalesce(distance_from_home_km, (SELECT quantile_cont(distance_from_home_km, 0.5) FROM e_dedup)) AS distance_from_home_km,
           overtime,
           coalesce(job_satisfaction, (SELECT quantile_cont(job_satisfaction, 0.5) FROM e_dedup)) AS job_satisfaction,
           work_life_balance, environment_satisfaction, performance_rating, training_times_last_year, attrition
    FROM e_dedup)
