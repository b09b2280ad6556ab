-- The files that belong to a feed, with their header and the required columns that it lacks.
WITH feeds(feed, required) AS (VALUES
    ('orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp']),
    ('order_items',
        ['order_id', 'order_item_id', 'product_id', 'seller_id', 'price', 'freight_value']),
    ('payments', ['order_id', 'payment_type', 'payment_value']),
    ('reviews', ['review_id', 'order_id', 'review_score']),
    ('customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix',
        'customer_city', 'customer_state']),
    ('products', ['product_id', 'product_category_name']),
    ('sellers', ['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state']),
    ('geolocation', ['geolocation_zip_code_prefix', 'geolocation_lat', 'geolocation_lng'])
), files AS (
    SELECT source_file, max(file_timestamp) AS file_timestamp,
        sum(ifnull(strlen(line_text), 0) + 1)::BIGINT AS file_size_bytes
    FROM landing_lines
    GROUP BY ALL
), contents AS (
    SELECT source_file, arg_min(fields, source_row) AS header, max(source_row) AS last_row
    FROM landed_records
    GROUP BY ALL
)
SELECT files.*, 'bronze_' || feed AS table_name, header, ifnull(last_row, 0) AS records,
    list_filter(required, lambda name: name NOT IN ifnull(header, [])) AS missing
FROM files
JOIN feeds ON starts_with(source_file, feed || '/') AND contains(source_file, feed || '_export')
LEFT JOIN contents USING (source_file)
