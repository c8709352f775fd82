WITH
@employees_cleaned,
vals AS (
    SELECT 'overtime' AS variable, overtime AS level, attrition AS y FROM e_clean
    UNION ALL SELECT 'department', department, attrition FROM e_clean
    UNION ALL SELECT 'job_level', CAST(job_level AS VARCHAR), attrition FROM e_clean),
o AS (SELECT variable, level, y, count(*) AS n FROM vals WHERE level IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
grid AS (SELECT l.variable, l.level, c.y FROM (SELECT DISTINCT variable, level FROM o) l
         JOIN (SELECT DISTINCT variable, y FROM o) c ON l.variable = c.variable),
cells AS (SELECT g.variable, g.level, g.y, coalesce(o.n, 0) AS obs FROM grid g
          LEFT JOIN o ON g.variable = o.variable AND g.level = o.level AND g.y = o.y),
m AS (SELECT *, sum(obs) OVER (PARTITION BY variable, level) AS rt, sum(obs) OVER (PARTITION BY variable, y) AS ct,
             sum(obs) OVER (PARTITION BY variable) AS n,
             (count(DISTINCT level) OVER (PARTITION BY variable) - 1) * (count(DISTINCT y) OVER (PARTITION BY variable) - 1) AS dof
      FROM cells),
t AS (
SELECT variable, CASE WHEN max(dof) = 0 THEN 0.0 ELSE sum(
           CASE WHEN dof = 1 THEN greatest(0, abs(obs - rt * ct / n) - 0.5) ** 2 / (rt * ct / n)
                ELSE (obs - rt * ct / n) ** 2 / (rt * ct / n) END) END AS chi2,
       CAST(max(dof) AS INTEGER) AS dof
FROM m GROUP BY variable),
@chi_square_tail
SELECT t.*, p.p_value, p.p_value < 0.05 AS significant
FROM t JOIN chi_tail p ON t.variable = p.variable
