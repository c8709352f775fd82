WITH
@purchases_cleaned,
c AS (
    SELECT (SELECT count(*) FROM purchases) AS raw,
           (SELECT count(*) FROM p_dedup) AS dedup,
           (SELECT count(*) FROM p_dedup WHERE quantity < 0) AS returns,
           (SELECT count(*) FROM p_dedup WHERE quantity IS NULL) AS null_qty,
           (SELECT count(*) FROM p_dedup WHERE quantity >= 0 AND product_category IS NULL) AS null_cat,
           (SELECT count(*) FROM p_blanked) AS final,
           (SELECT count(*) FROM p_blanked WHERE outlier) AS outliers,
           (SELECT count(*) FROM p_blanked WHERE discount_pct IS NULL) AS null_disc,
           (SELECT count(*) FROM p_blanked WHERE unit_price IS NULL) AS null_price)
SELECT * FROM (
    SELECT 1 AS step_no, 'dedupe_exact' AS step, raw AS rows_before, raw - dedup AS rows_affected, dedup AS rows_after FROM c
    UNION ALL SELECT 2, 'drop_returns', dedup, returns, dedup - returns FROM c
    UNION ALL SELECT 3, 'drop_missing_quantity', dedup - returns, null_qty, dedup - returns - null_qty FROM c
    UNION ALL SELECT 4, 'drop_missing_category', dedup - returns - null_qty, null_cat, final FROM c
    UNION ALL SELECT 5, 'null_price_outliers', final, outliers, final FROM c
    UNION ALL SELECT 6, 'fill_discount', final, null_disc, final FROM c
    UNION ALL SELECT 7, 'fill_price', final, null_price, final FROM c)
