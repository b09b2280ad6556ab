SELECT row_number() OVER (ORDER BY revenue DESC, customer_state NULLS LAST)::INT AS list_rank,
    customer_state, order_count, revenue, item_value
FROM state_revenue_rank
QUALIFY list_rank <= 10
