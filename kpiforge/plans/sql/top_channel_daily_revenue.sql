WITH
@channel_spend_cleaned
SELECT date, channel, sum(revenue) AS revenue
FROM c_clean WHERE channel IN (SELECT channel FROM c_ranked WHERE roas_rank <= 3)
GROUP BY date, channel
