WITH
@channel_spend_cleaned
SELECT * FROM c_clean
