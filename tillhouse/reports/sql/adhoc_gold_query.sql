SELECT order_id, order_date_key, payment_value, delivery_performance,
    customer_city, customer_state_name
FROM orders_with_customer
WHERE order_status = 'DELIVERED'
ORDER BY payment_value DESC, order_id
LIMIT 1000
