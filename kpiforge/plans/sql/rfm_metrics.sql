WITH
@purchases_cleaned,
@rfm_scored
SELECT * FROM rfm
