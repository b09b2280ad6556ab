SELECT month_start, revenue, revenue::DOUBLE / nullif(revenue_prev_year, 0) AS seasonality_index,
    avg(revenue) OVER y AS year_monthly_avg, stddev_pop(revenue) OVER y AS year_monthly_stddev,
    ifnull(revenue / nullif(year_monthly_avg, 0), 0) - 1 AS month_vs_average,
    ifnull((revenue - year_monthly_avg) / nullif(year_monthly_stddev, 0), 0) AS z_score,
    if(abs(z_score) > 2, 'Anomaly', 'Normal') AS anomaly_flag
FROM revenue_growth
WHERE order_count > 0
WINDOW y AS (PARTITION BY year(month_start))
