-- The orders under the dashboard's default filters.
FROM orders_with_customer
WHERE order_purchase_timestamp >= '2016-10-15' AND order_purchase_timestamp < '2018-09-01'
    AND order_status IN ('DELIVERED', 'SHIPPED') AND customer_state IN ('VL', 'QR', 'TB')
