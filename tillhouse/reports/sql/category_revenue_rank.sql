WITH sales AS (
    SELECT category_name_english, count(order_id) AS items_sold,
        ifnull(sum(price), 0)::DECIMAL(18, 2) AS item_revenue,
        ifnull(sum(total_item_value), 0)::DECIMAL(18, 2) AS item_total_value
    FROM dim_products LEFT JOIN fact_order_items USING (product_id)
    GROUP BY ALL
), catalogue AS (
    SELECT category_name_english, sum(p.total_sold_quantity)::BIGINT AS total_sold_quantity,
        sum(p.total_sold_quantity * avg_price)::DECIMAL(18, 2) AS estimated_revenue,
        ifnull(sum(positive_reviews) / nullif(sum(total_reviews), 0), 0) AS positive_review_rate
    FROM dim_products AS p
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (ORDER BY item_revenue DESC)::INT AS revenue_rank,
    dense_rank() OVER (ORDER BY estimated_revenue DESC)::INT AS estimated_rank
FROM sales JOIN catalogue USING (category_name_english)
