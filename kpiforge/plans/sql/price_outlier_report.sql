WITH
@purchases_cleaned
SELECT s.product_category, f.q1, f.q3, f.q3 + 3 * (f.q3 - f.q1) AS fence,
       count(*) FILTER (WHERE s.unit_price > f.q3 + 3 * (f.q3 - f.q1)) AS flagged,
       count(*) AS rows
FROM p_screened s JOIN p_fences f ON s.product_category = f.product_category
GROUP BY s.product_category, f.q1, f.q3
