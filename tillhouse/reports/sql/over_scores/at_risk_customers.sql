SELECT row_number() OVER (ORDER BY predicted_clv DESC, customer_key) AS list_rank,
    customer_key, recency, frequency, monetary, predicted_clv
FROM customer_clv
WHERE segment_label = 'At Risk'
QUALIFY list_rank <= 50
