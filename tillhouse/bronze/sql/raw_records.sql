-- Every row of every raw table, with its record as a JSON document.
WITH typed(table_name, record, loaded_at, path) AS (
    SELECT 'raw_orders', to_json(r), ingestion_timestamp, source_file
        FROM raw_orders AS r
    UNION ALL SELECT 'raw_order_items', to_json(r), ingestion_timestamp, source_file
        FROM raw_order_items AS r
    UNION ALL SELECT 'raw_payments', to_json(r), ingestion_timestamp, source_file
        FROM raw_payments AS r
    UNION ALL SELECT 'raw_reviews', to_json(r), ingestion_timestamp, source_file
        FROM raw_reviews AS r
    UNION ALL SELECT 'raw_customers', to_json(r), ingestion_timestamp, source_file
        FROM raw_customers AS r
    UNION ALL SELECT 'raw_products', to_json(r), ingestion_timestamp, source_file
        FROM raw_products AS r
    UNION ALL SELECT 'raw_sellers', to_json(r), ingestion_timestamp, source_file
        FROM raw_sellers AS r
)
SELECT table_name, loaded_at, path, false AS lacks_checksum,
    json_merge_patch(record, '{"ingestion_timestamp": null, "source_file": null,
        "source_row": null, "file_timestamp": null}')::TEXT AS document,
    list_count(document ->> '$.*') = 0 AS lacks_record
FROM typed
UNION ALL
SELECT 'raw_geolocation', ingestion_timestamp, source_file, checksum IS NULL,
    if(json_valid(raw_data), raw_data, NULL), raw_data IS NULL
FROM raw_geolocation
