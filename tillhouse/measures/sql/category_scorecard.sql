-- Items without a product count under the null category.
WITH items AS (
    SELECT category_name_english AS category, i.*
    FROM fact_order_items AS i FULL JOIN dim_products AS p ON i.product_key = p.product_key
), categories AS (
    SELECT category, count(DISTINCT product_key) AS products, count(order_id) AS units,
        ifnull(sum(price), 0)::DECIMAL(18, 2) AS revenue, avg(price) AS mean_price,
        ifnull(sum(freight_value), 0)::DECIMAL(18, 2) AS freight,
        sum(price)::DOUBLE / count(DISTINCT order_id) FILTER (price IS NOT NULL) AS basket,
        ifnull(sum(total_item_value), 0) AS billed, count(DISTINCT seller_key) AS sellers,
        dense_rank() OVER (ORDER BY ifnull(sum(price), 0) DESC)::INT AS place
    FROM items
    GROUP BY category
), seller_sales AS (
    SELECT category, sum(price) AS amount FROM items GROUP BY category, seller_key
)
SELECT category AS category_name_english, products AS total_products_sold, revenue AS item_revenue,
    freight AS item_freight, mean_price AS average_item_price, basket AS average_basket_size,
    (sum(billed) FILTER (place = 1) OVER ())::DECIMAL(18, 2) AS top_category_revenue,
    place AS category_revenue_rank,
    (SELECT ifnull(sum(positive_reviews) / nullif(sum(total_reviews), 0), 0) FROM dim_products
        WHERE dim_products.category_name_english = c.category) AS product_positive_review_rate,
    sellers AS active_sellers, revenue::DOUBLE / greatest(sellers, 1) AS revenue_per_seller,
    units / greatest(sellers, 1) AS items_per_seller, revenue AS seller_revenue,
    mean_price AS seller_avg_item_price, units AS seller_items_sold,
    (SELECT max(amount)::DECIMAL(18, 2) FROM seller_sales AS s
        WHERE s.category IS NOT DISTINCT FROM c.category) AS top_seller_revenue
FROM categories AS c
