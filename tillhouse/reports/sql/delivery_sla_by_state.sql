SELECT customer_state, count(*) AS total_orders,
    count(*) FILTER (delivery_performance = 'ON_TIME') AS on_time_orders,
    count(*) FILTER (delivery_performance = 'LATE') AS late_orders,
    total_orders - on_time_orders - late_orders AS pending_orders,
    on_time_orders / total_orders AS on_time_rate, late_orders / total_orders AS late_rate,
    count(*) FILTER (order_status = 'DELIVERED') AS delivered_orders,
    avg(if(delivery_performance = 'LATE', 100, 0)) FILTER (order_status = 'DELIVERED')
        AS delivered_late_pct,
    avg(delivery_days) AS avg_delivery_days,
    avg(estimated_delivery_days) - avg_delivery_days AS delivery_gap_days,
    if(delivery_gap_days < 0, 'SLA Breached', 'Within SLA') AS sla_status
FROM orders_with_customer
GROUP BY customer_state
