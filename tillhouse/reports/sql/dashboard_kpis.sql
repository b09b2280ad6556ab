SELECT if(grouping(customer_state) = 1, 'all', customer_state) AS state_filter,
    if(grouping(order_status) = 1, 'all', order_status) AS status_filter,
    sum(total_value)::DECIMAL(18, 2) AS total_revenue, count(*) AS total_orders,
    count(DISTINCT customer_key) AS total_customers, avg(avg_review_score) AS avg_review_score
FROM fact_orders LEFT JOIN dim_customers USING (customer_key)
GROUP BY CUBE (customer_state, order_status)
HAVING state_filter <> '' AND status_filter <> ''
