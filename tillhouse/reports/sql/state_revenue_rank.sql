WITH states AS (
    SELECT customer_state, count(*) AS order_count, sum(payment_value)::DECIMAL(18, 2) AS revenue,
        sum(total_value)::DECIMAL(18, 2) AS item_value,
        (dense_rank() OVER best)::INT AS revenue_rank, rank() OVER best <= 5 AS in_top_5
    FROM orders_with_customer
    GROUP BY customer_state
    WINDOW best AS (ORDER BY sum(payment_value) DESC)
)
SELECT *, ifnull((sum(if(in_top_5, revenue, 0)) OVER ())::DOUBLE
    / nullif(sum(revenue) OVER (), 0), 0) AS top_5_concentration
FROM states
