SELECT seller_id, lpad(trim(seller_zip_code_prefix, ' '), 5, '0') AS seller_zip_code_prefix,
    array_to_string(list_transform(
        regexp_extract_all(lower(trim(seller_city, ' ')), '[^ -]*[ -]?'),
        lambda word: upper(word[1]) || word[2:]), '') AS seller_city,
    upper(trim(seller_state, ' ')) AS seller_state, 0 AS is_inferred, source_file
FROM raw_sellers
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id
    ORDER BY ingestion_timestamp DESC, source_file DESC, source_row DESC) = 1
UNION ALL
SELECT DISTINCT seller_id, '00000', 'Unknown', 'UN', 1, 'inferred_from_items'
FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
WHERE seller_id IS NOT NULL
