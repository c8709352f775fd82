WITH
@employees_cleaned,
overall AS (SELECT avg(CASE WHEN attrition = 'Yes' THEN 1.0 ELSE 0.0 END) AS overall_rate FROM e_clean),
levels AS (
    SELECT 'overtime' AS variable, overtime AS level, attrition FROM e_clean
    UNION ALL
    SELECT 'job_satisfaction', regexp_replace(CAST(job_satisfaction AS VARCHAR), '\.0$', ''), attrition FROM e_clean
    UNION ALL
    SELECT 'department', department, attrition FROM e_clean)
SELECT variable, level, count(*) AS employees,
       avg(CASE WHEN attrition = 'Yes' THEN 1.0 ELSE 0.0 END) AS attrition_rate,
       (SELECT overall_rate FROM overall) AS overall_rate
FROM levels GROUP BY variable, level
