SELECT table_name, latest_ingestion,
    date_diff('microsecond', latest_ingestion, TIMESTAMP '2018-11-01') / 3.6e9 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error'
        WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM bronze_load_validation
