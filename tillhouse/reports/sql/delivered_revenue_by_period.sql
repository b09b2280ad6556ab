WITH placed AS (
    SELECT unnest(['month', 'quarter']) AS grain, year_number,
        unnest([month_number, quarter_number]) AS period_number,
        unnest([month_name, quarter_name]) AS period_name, payment_value, total_value
    FROM fact_orders JOIN dim_time ON order_date_key = date_key
    WHERE order_status = 'DELIVERED'
)
SELECT grain, year_number, period_number, period_name, count(*) AS order_count,
    sum(payment_value)::DECIMAL(18, 2) AS revenue, sum(total_value)::DECIMAL(18, 2) AS item_value,
    (sign(revenue) * ((abs(200 * revenue)::HUGEINT + order_count) // (2 * order_count)) * 0.01)
        ::DECIMAL(18, 2) AS avg_order_value
FROM placed
GROUP BY grain, year_number, period_number, period_name
