SELECT table_name, count(loaded_at) AS row_count, count(*) FILTER (lacks_record) AS null_raw_data,
    count(loaded_at) - count(path) AS null_source_file,
    count(*) FILTER (lacks_checksum) AS null_checksum, max(loaded_at) AS latest_ingestion,
    row_count > 0 AND null_raw_data = 0 AND null_source_file = 0 AS is_valid
FROM (SELECT 'raw_' || unnest(['orders', 'order_items', 'payments', 'reviews', 'customers',
    'products', 'sellers', 'geolocation']) AS table_name)
LEFT JOIN raw_records USING (table_name)
GROUP BY table_name
