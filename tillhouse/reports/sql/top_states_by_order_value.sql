WITH states AS (
    SELECT customer_state, customer_state_name,
        (sign(sum(payment_value)) * 0.01
            * ((abs(200 * sum(payment_value))::HUGEINT + count(*)) // (2 * count(*))))
            ::DECIMAL(18, 2) AS avg_order_value,
        count(*) AS total_orders
    FROM orders_with_customer
    WHERE order_status = 'DELIVERED'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY avg_order_value DESC, customer_state NULLS LAST)::INT
    AS list_rank, *
FROM states
WHERE total_orders > 100
QUALIFY list_rank <= 10
