shoppers_std AS (
    SELECT customer_id, signup_date,
           CASE country WHEN 'united kingdom' THEN 'United Kingdom' WHEN 'UK' THEN 'United Kingdom'
                        WHEN 'USA' THEN 'United States' ELSE country END AS country,
           coalesce(age, (SELECT quantile_cont(age, 0.5) FROM shoppers)) AS age,
           acquisition_channel
    FROM shoppers)
