SELECT customer_id, customer_unique_id, lpad(zip, greatest(length(zip), 5)::INT, '0')
        AS customer_zip_code_prefix,
    customer_city, customer_state, source_file, source_row,
    ifnull(length(zip) < 5, false) AS was_repaired
FROM (SELECT * RENAME (customer_zip_code_prefix AS zip) FROM raw_customers)
