WITH sent AS (
    SELECT product_id, lower(trim(product_category_name, ' ')) AS category, source_file,
        TRY_CAST(regexp_extract(trim(COLUMNS('_(lenght|qty|g|cm)$'), ' '),
            '^-?\d{1,9}(\.\d{1,6})?$') AS DECIMAL(15, 6))
    FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, source_row DESC) = 1
), measured AS (
    -- Each side is in millionths, so the product is exact.
    SELECT *, coalesce((product_length_cm * 1000000::HUGEINT)::HUGEINT
        * (product_height_cm * 1000000::HUGEINT)::HUGEINT
        * (product_width_cm * 1000000::HUGEINT)::HUGEINT, 0) AS volume
    FROM sent
)
SELECT product_id, category AS product_category_name,
    round(product_name_lenght)::INT AS product_name_length,
    round(product_description_lenght)::INT AS product_description_length,
    coalesce(round(product_photos_qty), 0)::INT AS product_photos_qty,
    COLUMNS('_(g|cm)$')::DOUBLE,
    (sign(volume) * ((abs(volume) + 5000000000000000) // 10000000000000000) * 0.01)::DECIMAL(30, 2)
        AS product_volume_cm3,
    CASE WHEN product_weight_g <= 500 THEN 'LIGHT' WHEN product_weight_g <= 2000 THEN 'MEDIUM'
        WHEN product_weight_g <= 10000 THEN 'HEAVY' ELSE 'VERY_HEAVY' END AS weight_category,
    0 AS is_inferred, source_file
FROM measured
UNION ALL
SELECT DISTINCT product_id, 'unknown', 1, 1, 0, 0, 0, 0, 0, 0, 'LIGHT', 1, 'inferred_from_items'
FROM raw_order_items ANTI JOIN sent USING (product_id)
WHERE product_id IS NOT NULL
