SELECT payment_key, order_id, payment_value,
    (payment_value - avg(payment_value) OVER ()) / nullif(stddev_samp(payment_value) OVER (), 0)
        AS z_score
FROM silver_payments
QUALIFY abs(z_score) > 3
