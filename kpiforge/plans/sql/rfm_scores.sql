WITH
@purchases_cleaned,
@rfm_scored
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score FROM rfm_segmented
