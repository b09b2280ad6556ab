WITH items AS (
    SELECT *, unnest(['ALL', strftime(order_date_key, '%Y-%m')]) AS period FROM fact_order_items
), baskets AS (
    SELECT period, avg(amount) AS basket
    FROM (SELECT period, sum(price) AS amount FROM items GROUP BY period, order_id)
    GROUP BY ALL
), leaders AS (
    SELECT period, max(amount) AS best
    FROM (SELECT period, sum(price) AS amount FROM items GROUP BY period, seller_key)
    GROUP BY ALL
)
SELECT period, count(*) AS items_sold, count(DISTINCT product_key) AS products_sold,
    count(DISTINCT seller_key) AS active_sellers,
    ifnull(sum(price), 0)::DECIMAL(18, 2) AS item_revenue,
    ifnull(sum(freight_value), 0)::DECIMAL(18, 2) AS item_freight,
    ifnull(avg(price), 0) AS avg_item_price,
    item_revenue::DOUBLE / active_sellers AS revenue_per_seller,
    items_sold / active_sellers AS items_per_seller, ifnull(basket, 0) AS avg_basket_size,
    ifnull(best, 0)::DECIMAL(18, 2) AS top_seller_revenue
FROM items JOIN baskets USING (period) JOIN leaders USING (period)
GROUP BY period, basket, best
