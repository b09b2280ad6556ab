-- Every calendar day from the first order to the last. Revenue is null on a day without orders.
WITH days AS (
    SELECT date_key, sum(payment_value)::DECIMAL(18, 2) AS revenue, count(order_id) AS order_count
    FROM dim_time LEFT JOIN fact_orders ON order_date_key = date_key
    GROUP BY ALL
)
FROM days
QUALIFY date_key BETWEEN min(date_key) FILTER (order_count > 0) OVER ()
    AND max(date_key) FILTER (order_count > 0) OVER ()
