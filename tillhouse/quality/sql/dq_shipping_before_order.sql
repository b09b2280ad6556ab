SELECT order_id, order_status, order_purchase_timestamp, order_delivered_carrier_date
FROM silver_orders
WHERE order_purchase_timestamp > order_delivered_carrier_date
