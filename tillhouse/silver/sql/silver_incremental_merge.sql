-- Every mention of a key, by its own feed (is_real) or by another, and the run that first sees it.
WITH mentions(table_name, key, is_real, loaded_at) AS (
    SELECT 'silver_orders', order_id, true, ingestion_timestamp FROM raw_orders
    UNION ALL SELECT 'silver_orders', order_id, false, ingestion_timestamp FROM raw_order_items
    UNION ALL SELECT 'silver_customers', customer_id, true, ingestion_timestamp FROM raw_customers
    UNION ALL SELECT 'silver_customers', customer_id, false, ingestion_timestamp FROM raw_orders
    UNION ALL SELECT 'silver_customers', 'UNKNOWN', false, TIMESTAMP '1900-01-01'
    UNION ALL SELECT 'silver_products', product_id, true, ingestion_timestamp FROM raw_products
    UNION ALL SELECT 'silver_products', product_id, false, ingestion_timestamp FROM raw_order_items
    UNION ALL SELECT 'silver_sellers', seller_id, true, ingestion_timestamp FROM raw_sellers
    UNION ALL SELECT 'silver_sellers', seller_id, false, ingestion_timestamp FROM raw_order_items
    UNION ALL SELECT 'silver_reviews', review_id, true, ingestion_timestamp FROM raw_reviews
    UNION ALL
    SELECT 'silver_order_items', order_id || '/' || round(TRY_CAST(regexp_extract(
            trim(order_item_id, ' '), '^-?\d{1,9}(\.\d{1,6})?$') AS DECIMAL(15, 6)))::INT,
        true, ingestion_timestamp
    FROM raw_order_items
    UNION ALL
    SELECT 'silver_payments', order_id || concat('/', round(TRY_CAST(regexp_extract(
            trim(payment_sequential, ' '), '^-?\d{1,9}(\.\d{1,6})?$') AS DECIMAL(15, 6)))::INT),
        true, ingestion_timestamp
    FROM raw_payments
), keys AS (
    SELECT table_name, min(run) AS first_run,
        coalesce(min(run) FILTER (is_real), 4) AS first_real_run,
        list(run) FILTER (is_real) AS real_runs
    FROM (SELECT *, 1 + (loaded_at > '2017-12-01')::INT + (loaded_at > '2018-06-01')::INT AS run
        FROM mentions)
    WHERE key IS NOT NULL
    GROUP BY table_name, key
), runs AS (
    SELECT run_number, 'silver_' || unnest(['orders', 'customers', 'products', 'sellers',
        'order_items', 'payments', 'reviews']) AS table_name
    FROM (VALUES (1), (2), (3)) AS numbers(run_number)
)
SELECT run_number, table_name,
    count(*) FILTER (first_run = run_number) AS inserted,
    count(*) FILTER (first_real_run < run_number AND run_number IN real_runs) AS updated,
    count(*) FILTER (first_run < run_number AND first_real_run = run_number) AS resolved,
    count(*) FILTER (first_run <= run_number AND first_real_run > run_number) AS inferred_rows,
    count(*) FILTER (first_run <= run_number) AS row_count
FROM runs LEFT JOIN keys USING (table_name)
GROUP BY ALL
