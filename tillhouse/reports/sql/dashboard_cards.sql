SELECT count(*) AS order_count, ifnull(sum(payment_value), 0)::DECIMAL(18, 2) AS revenue,
    count(DISTINCT customer_unique_id) AS unique_customers,
    avg(avg_review_score) AS avg_review_score
FROM dashboard_orders
