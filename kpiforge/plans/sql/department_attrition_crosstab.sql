WITH
@employees_cleaned,
c AS (SELECT department, attrition, count(*) AS n FROM e_clean
      WHERE department IS NOT NULL AND attrition IS NOT NULL GROUP BY 1, 2),
g AS (SELECT d.department, a.attrition FROM (SELECT DISTINCT department FROM c) d,
                                            (SELECT DISTINCT attrition FROM c) a)
SELECT g.department, g.attrition, coalesce(c.n, 0) AS employees
FROM g LEFT JOIN c ON g.department = c.department AND g.attrition = c.attrition
