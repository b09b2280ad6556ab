SELECT dimension, bucket, count(*) AS order_count, sum(payment_value)::DECIMAL(18, 2) AS revenue,
    avg(payment_value) AS avg_order_value
FROM (
    SELECT unnest(['payment_type', 'max_installments', 'avg_review_score']) AS dimension,
        unnest([payment_type, max_installments::TEXT, avg_review_score::TEXT]) AS bucket,
        payment_value
    FROM fact_orders
    WHERE order_status = 'DELIVERED'
)
WHERE bucket IS NOT NULL
GROUP BY ALL
