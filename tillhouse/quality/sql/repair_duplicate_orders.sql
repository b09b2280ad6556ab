SELECT order_id, customer_id, order_status, order_purchase_timestamp,
    ingestion_timestamp, source_file, source_row,
    if(order_id IS NULL, 0, count(*) OVER (PARTITION BY order_id) - 1) AS removed_rows
FROM raw_orders
QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id
    ORDER BY ingestion_timestamp DESC, source_file DESC, source_row DESC) = 1
