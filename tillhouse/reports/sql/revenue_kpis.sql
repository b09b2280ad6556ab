SELECT period, count(*) AS total_orders, count(DISTINCT customer_key) AS active_customers,
    sum(payment_value)::DECIMAL(18, 2) AS total_revenue,
    sum(o.total_product_value)::DECIMAL(18, 2) AS total_product_value,
    sum(o.total_freight)::DECIMAL(18, 2) AS total_freight,
    sum(profit_margin)::DECIMAL(18, 2) AS total_profit_margin,
    sum(o.total_items)::BIGINT AS total_items, avg(payment_value) AS avg_order_value,
    total_revenue::DOUBLE / active_customers AS revenue_per_customer,
    avg(o.total_items) AS items_per_order,
    ifnull(sum(o.total_freight)::DOUBLE / nullif(sum(o.total_product_value), 0), 0)
        AS freight_share,
    avg(profit_margin_pct) AS avg_profit_margin_pct, avg(o.avg_review_score) AS avg_review_score,
    avg(distinct_products) AS avg_distinct_products,
    avg((o.avg_review_score >= 4.5)::INT) AS five_star_share,
    avg((o.total_items > 1)::INT) AS cross_sell_rate
FROM orders_by_period AS o
GROUP BY period
