SELECT customer_id, customer_unique_id,
    lpad(sent.customer_zip_code_prefix, 5, '0') AS customer_zip_code_prefix,
    array_to_string(list_transform(
        regexp_extract_all(lower(trim(customer_city, ' ')), '[^ -]*[ -]?'),
        lambda word: upper(word[1]) || word[2:]), '') AS customer_city,
    upper(trim(customer_state, ' ')) AS customer_state,
    coalesce(length(trim(sent.customer_zip_code_prefix, ' ')) < 3, true) AS is_invalid_zip,
    coalesce(trim(sent.customer_city, ' ') = '', true) AS is_missing_city,
    0 AS is_inferred, source_file
FROM raw_customers AS sent
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY ingestion_timestamp DESC, source_file DESC, source_row DESC) = 1
UNION ALL
SELECT customer_id, 'UNKNOWN', '00000', 'Unknown', 'UN', false, false, 1,
    if(customer_id = 'UNKNOWN', 'system', 'inferred_from_orders')
FROM (SELECT customer_id FROM raw_orders UNION SELECT 'UNKNOWN')
ANTI JOIN raw_customers USING (customer_id)
WHERE customer_id IS NOT NULL
