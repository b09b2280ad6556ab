WITH sent AS (
    SELECT order_id, customer_id, upper(trim(order_status, ' ')) AS order_status, source_file,
        TRY_CAST(regexp_extract(trim(COLUMNS('^order_.*_(timestamp|at|date)$'), ' '),
            '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?$') AS TIMESTAMP),
        0 AS is_inferred
    FROM raw_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, source_row DESC) = 1
), known AS (
    FROM sent
    UNION ALL BY NAME
    SELECT DISTINCT order_id, 'UNKNOWN' AS customer_id, 'UNAVAILABLE' AS order_status,
        'inferred_from_items' AS source_file, 1 AS is_inferred
    FROM raw_order_items ANTI JOIN sent USING (order_id)
    WHERE order_id IS NOT NULL
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
    order_purchase_timestamp::DATE AS order_purchase_date,
    order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
    order_estimated_delivery_date,
    (order_delivered_customer_date::DATE - order_purchase_date)::INT AS actual_delivery_days,
    (order_estimated_delivery_date::DATE - order_purchase_date)::INT AS estimated_delivery_days,
    CASE order_delivered_customer_date <= order_estimated_delivery_date
        WHEN true THEN 'ON_TIME' WHEN false THEN 'LATE' ELSE 'PENDING' END AS delivery_performance,
    is_inferred, source_file
FROM known
