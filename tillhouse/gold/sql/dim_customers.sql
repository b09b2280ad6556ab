WITH history AS (
    SELECT customer_id, min(order_purchase_timestamp) AS first_order_date,
        max(order_purchase_timestamp) AS last_order_date, count(DISTINCT order_id) AS n,
        (100 * sum(payment_value))::HUGEINT AS cents
    FROM silver_orders LEFT JOIN silver_payments USING (order_id)
    GROUP BY ALL
)
SELECT md5(customer_id) AS customer_key, customer_id, customer_unique_id,
    customer_zip_code_prefix, customer_city, customer_state,
    coalesce((SELECT min(state_name) FROM state_names WHERE upper(state_code) = customer_state),
        customer_state) AS customer_state_name,
    first_order_date, last_order_date, coalesce(n, 0) AS total_orders,
    coalesce(cents * 0.01, 0)::DECIMAL(18, 2) AS total_spent,
    (DATE '2018-11-01' - last_order_date::DATE)::INT AS recency_days,
    coalesce(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01, 0)::DECIMAL(18, 2)
        AS avg_order_value,
    (last_order_date::DATE - first_order_date::DATE)::INT AS customer_lifetime_days
FROM silver_customers LEFT JOIN history USING (customer_id)
