WITH
@shoppers_standardized
SELECT * FROM shoppers_std
