WITH
@purchases_cleaned
SELECT * FROM cleaned
