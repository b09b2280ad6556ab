SELECT * EXCLUDE (cluster_id, model_version, scored_at),
    row_number() OVER (PARTITION BY segment_label ORDER BY predicted_clv DESC, customer_key)
        AS example_rank
FROM customer_segments
QUALIFY example_rank <= 3
