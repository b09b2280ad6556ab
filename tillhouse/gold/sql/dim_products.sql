WITH sales AS (
    SELECT product_id, count(DISTINCT order_id) AS baskets, count(*) AS units,
        sum(order_item_id) AS line_numbers,
        (100 * sum(price))::HUGEINT AS prices, count(price) AS priced,
        (100 * sum(freight_value))::HUGEINT AS freight, count(freight_value) AS shipped
    FROM silver_order_items
    GROUP BY ALL
), opinions AS (
    SELECT product_id, count(*) AS pairs, sum(review_score) AS stars, count(review_score) AS scored,
        count(*) FILTER (review_score >= 4) AS good, count(*) FILTER (review_score <= 2) AS bad
    FROM silver_order_items JOIN silver_reviews USING (order_id)
    GROUP BY ALL
)
SELECT md5(product_id) AS product_key, product_id, product_category_name,
    ifnull(product_category_name_english, 'Other') AS category_name_english,
    COLUMNS('^product_.*_(g|cm|cm3)$'), weight_category, product_photos_qty,
    ifnull(baskets, 0) AS total_orders, ifnull(units, 0) AS units_sold,
    ifnull(line_numbers, 0)::BIGINT AS total_sold_quantity,
    ifnull(sign(prices) * ((2 * abs(prices) + priced) // (2 * priced)) * 0.01, 0)::DECIMAL(18, 2)
        AS avg_price,
    ifnull(sign(freight) * ((2 * abs(freight) + shipped) // (2 * shipped)) * 0.01, 0)
        ::DECIMAL(18, 2) AS avg_freight,
    ifnull(sign(stars) * ((200 * abs(stars) + scored) // (2 * scored)) * 0.01, 0)::DECIMAL(18, 2)
        AS avg_review_score,
    ifnull(pairs, 0) AS total_reviews, ifnull(good, 0) AS positive_reviews,
    ifnull(bad, 0) AS negative_reviews
FROM silver_products
LEFT JOIN sales USING (product_id)
LEFT JOIN opinions USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
