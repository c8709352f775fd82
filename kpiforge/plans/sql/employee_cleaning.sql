WITH
@employees_cleaned
SELECT * FROM e_clean
