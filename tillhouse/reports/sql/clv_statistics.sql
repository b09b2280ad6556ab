SELECT grouping(customer_state) = 1 AS is_total, customer_state, count(*) AS customers,
    sum(predicted_clv)::DECIMAL(18, 2) AS total_clv, avg(predicted_clv) AS avg_clv,
    median(predicted_clv::DOUBLE) AS median_clv, stddev_pop(predicted_clv) AS stddev_clv,
    ifnull(stddev_clv / nullif(avg_clv, 0), 0) AS clv_variation,
    avg(recency) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
    avg(purchase_regularity) AS avg_regularity, avg(lifespan_days) AS avg_lifespan_days
FROM rfm_features
GROUP BY ROLLUP (customer_state)
