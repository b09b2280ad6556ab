SELECT customer_state,
    row_number() OVER (PARTITION BY customer_state ORDER BY predicted_clv DESC, customer_key)
        AS state_rank,
    customer_key, customer_unique_id, customer_city, total_spent, predicted_clv, segment_label
FROM customer_clv JOIN dim_customers USING (customer_key)
WHERE customer_state IS NOT NULL
QUALIFY state_rank <= 5
