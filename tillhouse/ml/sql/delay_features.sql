SELECT order_id, total_freight, payment_value, ifnull(f.delivery_days, 0) AS delivery_days,
    ifnull(f.estimated_delivery_days, 0) AS estimated_delivery_days,
    ifnull(month(order_date_key), 0)::INT AS purchase_month,
    if(isodow(order_date_key) >= 6, 1, 0) AS is_weekend_purchase,
    if(f.delivery_days > f.estimated_delivery_days, 1, 0) AS is_late
FROM fact_orders AS f
WHERE order_status IN ('DELIVERED', 'CANCELED') AND delivery_performance <> 'PENDING'
