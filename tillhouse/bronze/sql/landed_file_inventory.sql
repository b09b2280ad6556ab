SELECT source_file, file_timestamp, file_size_bytes, records AS file_records,
    table_name AS target_table,
    if(missing = [], NULL, 'Header lacks required columns: ' || array_to_string(missing, ', '))
        AS error_message
FROM landed_files
