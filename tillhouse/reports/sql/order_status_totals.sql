SELECT order_status, total_orders, revenue FROM order_status_funnel
