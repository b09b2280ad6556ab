SELECT order_id, ifnull(delivery_days - estimated_delivery_days, 0) AS delivery_delta,
    least(1, greatest(0, total_freight::DOUBLE / ifnull(nullif(payment_value, 0), 1)))
        AS freight_ratio,
    max_installments, payment_value, avg_review_score AS actual_review_score,
    CASE WHEN avg_review_score <= 0 THEN NULL WHEN avg_review_score >= 4 THEN 'POSITIVE'
        WHEN avg_review_score = 3 THEN 'NEUTRAL' ELSE 'NEGATIVE' END AS review_category
FROM fact_orders
WHERE order_status = 'DELIVERED'
