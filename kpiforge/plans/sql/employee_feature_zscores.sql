WITH
@employees_cleaned,
f AS (SELECT employee_id, CAST(job_satisfaction AS DOUBLE) AS job_satisfaction,
             CAST(work_life_balance AS DOUBLE) AS work_life_balance,
             CAST(environment_satisfaction AS DOUBLE) AS environment_satisfaction,
             CASE WHEN overtime = 'Yes' THEN 1.0 ELSE 0.0 END AS overtime_flag,
             CAST(years_since_last_promotion AS DOUBLE) AS years_since_last_promotion,
             distance_from_home_km, monthly_income, CAST(years_at_company AS DOUBLE) AS years_at_company,
             CAST(job_level AS DOUBLE) AS job_level, CAST(training_times_last_year AS DOUBLE) AS training_times_last_year
      FROM e_clean)
SELECT employee_id,
       coalesce((job_satisfaction - avg(job_satisfaction) OVER ()) / nullif(stddev_pop(job_satisfaction) OVER (), 0), 0.0) AS z_job_satisfaction,
       coalesce((work_life_balance - avg(work_life_balance) OVER ()) / nullif(stddev_pop(work_life_balance) OVER (), 0), 0.0) AS z_work_life_balance,
       coalesce((environment_satisfaction - avg(environment_satisfaction) OVER ()) / nullif(stddev_pop(environment_satisfaction) OVER (), 0), 0.0) AS z_environment_satisfaction,
       coalesce((overtime_flag - avg(overtime_flag) OVER ()) / nullif(stddev_pop(overtime_flag) OVER (), 0), 0.0) AS z_overtime_flag,
       coalesce((years_since_last_promotion - avg(years_since_last_promotion) OVER ()) / nullif(stddev_pop(years_since_last_promotion) OVER (), 0), 0.0) AS z_years_since_last_promotion,
       coalesce((distance_from_home_km - avg(distance_from_home_km) OVER ()) / nullif(stddev_pop(distance_from_home_km) OVER (), 0), 0.0) AS z_distance_from_home_km,
       coalesce((monthly_income - avg(monthly_income) OVER ()) / nullif(stddev_pop(monthly_income) OVER (), 0), 0.0) AS z_monthly_income,
       coalesce((years_at_company - avg(years_at_company) OVER ()) / nullif(stddev_pop(years_at_company) OVER (), 0), 0.0) AS z_years_at_company,
       coalesce((job_level - avg(job_level) OVER ()) / nullif(stddev_pop(job_level) OVER (), 0), 0.0) AS z_job_level,
       coalesce((training_times_last_year - avg(training_times_last_year) OVER ()) / nullif(stddev_pop(training_times_last_year) OVER (), 0), 0.0) AS z_training_times_last_year
FROM f
