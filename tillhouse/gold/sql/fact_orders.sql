WITH sold AS (
    SELECT order_id, count(order_item_id) AS units, count(DISTINCT product_id) AS products,
        count(DISTINCT seller_id) AS sellers, ifnull(100 * sum(price), 0)::HUGEINT AS goods,
        ifnull(100 * sum(freight_value), 0)::HUGEINT AS freight,
        ifnull(100 * sum(total_item_value), 0)::HUGEINT AS billed
    FROM silver_orders LEFT JOIN silver_order_items USING (order_id)
    GROUP BY ALL
), settled AS (
    SELECT order_id, count(payment_key) AS payments, ifnull(max(payment_installments), 0) AS parts,
        string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS methods,
        ifnull(100 * sum(payment_value), 0)::HUGEINT AS paid
    FROM silver_orders LEFT JOIN silver_payments USING (order_id)
    GROUP BY ALL
), rated AS (
    SELECT order_id, count(review_id) AS reviews, sum(review_score) AS stars,
        count(review_score) AS scored
    FROM silver_orders LEFT JOIN silver_reviews USING (order_id)
    GROUP BY ALL
)
SELECT md5(order_id) AS order_key, order_id,
    md5(ifnull(customer_id, '_dbt_utils_surrogate_key_null_')) AS customer_key,
    order_purchase_date AS order_date_key, order_status,
    if(payments > 0, ifnull(methods, ''), NULL) AS payment_type,
    COLUMNS('^order_(purchase_timestamp|approved|delivered|estimated)'),
    units AS total_items, products AS distinct_products, sellers AS distinct_sellers,
    (goods * 0.01)::DECIMAL(18, 2) AS total_product_value,
    (freight * 0.01)::DECIMAL(18, 2) AS total_freight,
    (billed * 0.01)::DECIMAL(18, 2) AS total_value, (paid * 0.01)::DECIMAL(18, 2) AS payment_value,
    payments AS payment_count, parts AS max_installments, actual_delivery_days AS delivery_days,
    estimated_delivery_days, delivery_performance,
    ifnull(sign(stars) * ((200 * abs(stars) + scored) // (2 * scored)) * 0.01, 0)::DECIMAL(18, 2)
        AS avg_review_score,
    reviews AS review_count, ((paid - goods - freight) * 0.01)::DECIMAL(18, 2) AS profit_margin,
    if(billed > 0, sign(paid - billed) * ((20000 * abs(paid - billed) + billed) // (2 * billed))
        * 0.01, 0)::DECIMAL(18, 2) AS profit_margin_pct,
    if(goods > 0, sign(freight) * ((20000 * abs(freight) + goods) // (2 * goods))
        * 0.01, 0)::DECIMAL(18, 2) AS freight_ratio_pct
FROM silver_orders
JOIN sold USING (order_id) JOIN settled USING (order_id) JOIN rated USING (order_id)
