WITH months AS (
    SELECT date_trunc('month', date_key)::DATE AS month_start,
        ifnull(sum(revenue), 0)::DECIMAL(18, 2) AS revenue, sum(order_count)::BIGINT AS order_count
    FROM daily_revenue
    GROUP BY ALL
)
SELECT month_start, revenue, lag(revenue, 1, 0) OVER w AS revenue_prev_month,
    lag(revenue, 3, 0) OVER w AS revenue_prev_quarter,
    lag(revenue, 12, 0) OVER w AS revenue_prev_year,
    order_count, lag(order_count, 1, 0) OVER w AS orders_prev_month,
    ifnull(revenue::DOUBLE / nullif(revenue_prev_month, 0) - 1, 0) AS revenue_mom_growth,
    ifnull(revenue::DOUBLE / nullif(revenue_prev_year, 0) - 1, 0) AS revenue_yoy_growth,
    ifnull(order_count / nullif(orders_prev_month, 0) - 1, 0) AS orders_mom_growth
FROM months
WINDOW w AS (ORDER BY month_start)
