WITH sales AS (
    SELECT seller_id, count(DISTINCT order_id) AS baskets, count(*) AS units,
        (100 * sum(price))::HUGEINT AS cents, count(price) AS priced,
        min(order_purchase_timestamp) AS earliest, max(order_purchase_timestamp) AS latest
    FROM silver_order_items JOIN silver_orders USING (order_id)
    GROUP BY ALL
)
SELECT md5(seller_id) AS seller_key, seller_id, seller_zip_code_prefix, seller_city, seller_state,
    coalesce((SELECT min(state_name) FROM state_names WHERE upper(state_code) = seller_state),
        seller_state) AS seller_state_name,
    ifnull(baskets, 0) AS total_orders, ifnull(units, 0) AS total_items_sold,
    ifnull(cents * 0.01, 0)::DECIMAL(18, 2) AS total_revenue,
    ifnull(sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) * 0.01, 0)::DECIMAL(18, 2)
        AS avg_item_price,
    earliest AS first_sale_date, latest AS last_sale_date
FROM silver_sellers LEFT JOIN sales USING (seller_id)
