SELECT table_name, row_count AS total_records, latest_ingestion AS latest_record,
    date_diff('hour', latest_ingestion, TIMESTAMP '2018-11-01') AS hours_since_latest,
    count(*) FILTER (loaded_at >= '2018-10-25' AND hour(loaded_at) < 6) AS off_hours_count,
    ifnull(hours_since_latest > 48, false) OR 10 * off_hours_count > row_count AS failed
FROM bronze_load_validation LEFT JOIN raw_records USING (table_name)
GROUP BY table_name, row_count, latest_ingestion
