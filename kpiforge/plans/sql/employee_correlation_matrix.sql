WITH
@employees_cleaned,
v AS (SELECT unnest(['age', 'monthly_income', 'years_at_company', 'years_since_last_promotion',
                     'distance_from_home_km', 'job_satisfaction', 'work_life_balance', 'environment_satisfaction',
                     'training_times_last_year']) AS name),
long AS (
    SELECT row_number() OVER () AS rid, * FROM e_clean),
vals AS (
    SELECT rid, 'age' AS name, CAST(age AS DOUBLE) AS value FROM long
    UNION ALL SELECT rid, 'monthly_income', monthly_income FROM long
    UNION ALL SELECT rid, 'years_at_company', years_at_company FROM long
    UNION ALL SELECT rid, 'years_since_last_promotion', years_since_last_promotion FROM long
    UNION ALL SELECT rid, 'distance_from_home_km', distance_from_home_km FROM long
    UNION ALL SELECT rid, 'job_satisfaction', job_satisfaction FROM long
    UNION ALL SELECT rid, 'work_life_balance', work_life_balance FROM long
    UNION ALL SELECT rid, 'environment_satisfaction', environment_satisfaction FROM long
    UNION ALL SELECT rid, 'training_times_last_year', training_times_last_year FROM long)
SELECT a.name AS x, b.name AS y,
       CASE WHEN var_pop(a.value) = 0 OR var_pop(b.value) = 0 THEN NULL
            WHEN a.name = b.name THEN 1.0 ELSE corr(a.value, b.value) END AS correlation
FROM vals a JOIN vals b ON a.rid = b.rid
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY a.name, b.name
