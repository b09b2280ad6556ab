WITH runs AS (
    SELECT unnest(['2017-06-01', '2017-12-01', '2018-06-01', '2018-11-01'])::TIMESTAMP AS run_time
), seen AS (
    FROM raw_customers JOIN runs ON ingestion_timestamp <= run_time
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, run_time
        ORDER BY ingestion_timestamp DESC, source_file DESC, source_row DESC) = 1
), records AS (
    SELECT * EXCLUDE (run_time), min(run_time) AS first_seen FROM seen GROUP BY ALL
)
SELECT customer_id, customer_unique_id,
    lpad(records.customer_zip_code_prefix, 5, '0') AS customer_zip_code_prefix,
    array_to_string(list_transform(
        regexp_extract_all(lower(trim(customer_city, ' ')), '[^ -]*[ -]?'),
        lambda word: upper(word[1]) || word[2:]), '') AS customer_city,
    upper(trim(customer_state, ' ')) AS customer_state,
    coalesce(length(trim(records.customer_zip_code_prefix, ' ')) < 3, true) AS is_invalid_zip,
    ingestion_timestamp AS valid_from,
    lead(if(customer_unique_id IS NULL, first_seen, ingestion_timestamp))
        OVER (PARTITION BY customer_id ORDER BY first_seen) AS valid_to,
    valid_to IS NULL AS is_current
FROM records
QUALIFY customer_unique_id IS NOT NULL
