WITH typed AS (
    SELECT order_id, payment_type, ingestion_timestamp, source_file, source_row,
        TRY_CAST(regexp_extract(trim(COLUMNS('^payment_(sequential|installments|value)$'), ' '),
            '^-?\d{1,9}(\.\d{1,6})?$') AS DECIMAL(15, 6))
    FROM raw_payments
    WHERE order_id IS NOT NULL
), latest AS (
    SELECT *, round(payment_sequential)::INT AS sequence, round(payment_installments)::INT AS parts,
        (payment_value * 1000000::HUGEINT)::HUGEINT AS units,
        10000 * if(parts > 0, parts, 1)::HUGEINT AS divisor
    FROM typed
    QUALIFY row_number() OVER (PARTITION BY order_id, round(payment_sequential)
        ORDER BY ingestion_timestamp DESC, source_file DESC, source_row DESC) = 1
)
SELECT md5(order_id || '-' || coalesce(sequence::TEXT, '_dbt_utils_surrogate_key_null_'))
        AS payment_key,
    order_id, sequence AS payment_sequential, lower(trim(payment_type, ' ')) AS payment_type,
    parts AS payment_installments, round(payment_value, 2)::DECIMAL(18, 2) AS payment_value,
    (sign(units) * ((2 * abs(units) + divisor) // (2 * divisor)) * 0.01)::DECIMAL(18, 2)
        AS installment_value,
    source_file
FROM latest
