SELECT customer_key, count(*) AS order_count, avg(payment_value) AS avg_order_value,
    avg(max_installments) AS avg_installments,
    least(1, greatest(0, sum(total_freight)::DOUBLE / ifnull(nullif(sum(total_value), 0), 1)))
        AS freight_ratio,
    avg(avg_review_score) AS avg_review_score,
    avg(ifnull(delivery_days - estimated_delivery_days, 0)) AS avg_delivery_delta,
    sum(payment_value)::DECIMAL(18, 2) AS predicted_clv
FROM fact_orders
WHERE order_status = 'DELIVERED'
GROUP BY customer_key
