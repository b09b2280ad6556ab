WITH typed AS (
    SELECT order_id, product_id, seller_id, ingestion_timestamp, source_file, source_row,
        TRY_CAST(regexp_extract(trim(COLUMNS('^(order_item_id|price|freight_value)$'), ' '),
            '^-?\d{1,9}(\.\d{1,6})?$') AS DECIMAL(15, 6)),
        TRY_CAST(regexp_extract(trim(COLUMNS('shipping_limit_date'), ' '),
            '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?$') AS TIMESTAMP)
    FROM raw_order_items
), lines AS (
    SELECT *, round(order_item_id)::INT AS line,
        (price * 1000000::HUGEINT)::HUGEINT AS price_units,
        (freight_value * 1000000::HUGEINT)::HUGEINT AS freight_units
    FROM typed
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, round(order_item_id)
        ORDER BY ingestion_timestamp DESC, source_file DESC, source_row DESC) = 1
)
SELECT md5(order_id || '-' || line) AS order_item_key, order_id, line AS order_item_id,
    product_id, seller_id, shipping_limit_date,
    round(lines.price, 2)::DECIMAL(18, 2) AS price,
    round(lines.freight_value, 2)::DECIMAL(18, 2) AS freight_value,
    round(lines.price + lines.freight_value, 2)::DECIMAL(18, 2) AS total_item_value,
    if(price_units > 0, sign(freight_units) * 0.01
        * ((20000 * abs(freight_units) + price_units) // (2 * price_units)), 0)::DECIMAL(20, 2)
        AS freight_percentage,
    source_file
FROM lines
