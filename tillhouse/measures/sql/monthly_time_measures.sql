WITH days AS (
    SELECT order_date_key AS date_key, sum(payment_value) AS revenue, count(*) AS order_count
    FROM fact_orders
    WHERE order_date_key IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT date_trunc('month', date_key)::DATE AS month_start,
        sum(revenue)::DECIMAL(18, 2) AS revenue, sum(order_count)::BIGINT AS order_count
    FROM days
    GROUP BY ALL
), compared AS (
    SELECT t.*, ifnull(m.revenue, 0) AS revenue_prev_month,
        ifnull(q.revenue, 0) AS revenue_prev_quarter, ifnull(y.revenue, 0) AS revenue_prev_year,
        ifnull(m.order_count, 0) AS orders_prev_month
    FROM totals AS t
    LEFT JOIN totals AS m ON m.month_start = t.month_start - INTERVAL 1 MONTH
    LEFT JOIN totals AS q ON q.month_start = t.month_start - INTERVAL 3 MONTH
    LEFT JOIN totals AS y ON y.month_start = t.month_start - INTERVAL 12 MONTH
), months AS (
    SELECT *, sum(revenue) OVER q AS revenue_q, sum(revenue) OVER y AS revenue_y,
        sum(order_count) OVER q AS orders_q, sum(order_count) OVER y AS orders_y,
        ifnull(revenue::DOUBLE / nullif(revenue_prev_month, 0) - 1, 0) AS revenue_mom_growth,
        ifnull(revenue::DOUBLE / nullif(revenue_prev_year, 0) - 1, 0) AS revenue_yoy_growth,
        ifnull(order_count / nullif(orders_prev_month, 0) - 1, 0) AS orders_mom_growth,
        revenue::DOUBLE / nullif(revenue_prev_year, 0) AS seasonality_index,
        avg(revenue) OVER whole_year AS year_monthly_avg,
        stddev_pop(revenue) OVER whole_year AS year_monthly_stddev,
        ifnull(revenue / nullif(year_monthly_avg, 0), 0) - 1 AS month_vs_average,
        ifnull((revenue - year_monthly_avg) / nullif(year_monthly_stddev, 0), 0) AS z_score,
        if(abs(z_score) > 2, 'Anomaly', 'Normal') AS anomaly_flag
    FROM compared
    WINDOW q AS (PARTITION BY year(month_start), quarter(month_start) ORDER BY month_start),
        y AS (PARTITION BY year(month_start) ORDER BY month_start),
        whole_year AS (PARTITION BY year(month_start))
)
SELECT year(month_start)::INT AS year_number, month(month_start)::INT AS month_number,
    order_count AS total_orders, revenue AS total_revenue, revenue AS revenue_mtd,
    revenue_q::DECIMAL(18, 2) AS revenue_qtd, revenue_y::DECIMAL(18, 2) AS revenue_ytd,
    order_count AS orders_mtd, orders_y::BIGINT AS orders_ytd,
    revenue_prev_month AS revenue_previous_month, revenue_prev_quarter AS revenue_previous_quarter,
    revenue_prev_year AS revenue_previous_year, orders_prev_month AS orders_previous_month,
    revenue_mom_growth AS revenue_mom_growth_pct, revenue_yoy_growth AS revenue_yoy_growth_pct,
    orders_mom_growth AS orders_mom_growth_pct,
    ['#d62728', '#7f7f7f', '#2ca02c'][2 + sign(revenue_yoy_growth)] AS revenue_growth_color,
    (SELECT avg(d.revenue) FROM days AS d
        WHERE last_day(month_start) - date_key BETWEEN 0 AND 6) AS revenue_7_day_ma,
    (SELECT avg(d.revenue) FROM days AS d
        WHERE last_day(month_start) - date_key BETWEEN 0 AND 29) AS revenue_30_day_ma,
    revenue_qtd AS selected_period_revenue, orders_q::BIGINT AS selected_period_orders,
    revenue_prev_year AS revenue_same_month_last_year, seasonality_index,
    year_monthly_avg AS monthly_revenue_average, month_vs_average, z_score AS revenue_z_score,
    anomaly_flag AS is_anomaly,
    CASE WHEN z_score > 2 THEN '#2ca02c' WHEN z_score < -2 THEN '#d62728' ELSE '#7f7f7f' END
        AS anomaly_color
FROM months
