WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(order_date_key)),
        max(order_date_key), INTERVAL 1 MONTH))) AS month_end
    FROM dashboard_orders
)
SELECT month_end, count(order_id) AS order_count,
    ifnull(sum(payment_value), 0)::DECIMAL(18, 2) AS revenue,
    count(DISTINCT customer_unique_id) AS unique_customers,
    avg(avg_review_score) AS avg_review_score
FROM months LEFT JOIN dashboard_orders ON last_day(order_date_key) = month_end
GROUP BY month_end
