SELECT row_number() OVER (ORDER BY ifnull(sum(price), 0) DESC, category_name_english)::INT
        AS list_rank,
    category_name_english, count(*) AS items_sold,
    ifnull(sum(price), 0)::DECIMAL(18, 2) AS item_revenue
FROM fact_order_items JOIN dim_products USING (product_id)
WHERE order_id IN (SELECT order_id FROM dashboard_orders)
GROUP BY category_name_english
QUALIFY list_rank <= 10
