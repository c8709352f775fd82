WITH
@employees_cleaned
SELECT column_name, missing, missing / (SELECT count(*) FROM e_dedup) AS share
FROM (UNPIVOT (SELECT count(*) - count(employee_id) AS employee_id, count(*) - count(age) AS age,
                      count(*) - count(department) AS department, count(*) - count(job_level) AS job_level,
                      count(*) - count(monthly_income) AS monthly_income,
                      count(*) - count(years_at_company) AS years_at_company,
                      count(*) - count(years_since_last_promotion) AS years_since_last_promotion,
                      count(*) - count(distance_from_home_km) AS distance_from_home_km,
                      count(*) - count(overtime) AS overtime, count(*) - count(job_satisfaction) AS job_satisfaction,
                      count(*) - count(work_life_balance) AS work_life_balance,
                      count(*) - count(environment_satisfaction) AS environment_satisfaction,
                      count(*) - count(performance_rating) AS performance_rating,
                      count(*) - count(training_times_last_year) AS training_times_last_year,
                      count(*) - count(attrition) AS attrition
               FROM e_dedup)
      ON COLUMNS(*) INTO NAME column_name VALUE missing)
