SELECT period, count(*) AS row_count, avg(total_value) AS current_mean,
    stddev_samp(total_value) AS current_stddev,
    abs(current_mean - 120.65) / 153.42 AS mean_z_score, current_stddev / 153.42 AS stddev_ratio,
    ifnull(mean_z_score > 2 OR stddev_ratio > 3 OR row_count < 100, false) AS failed
FROM orders_by_period
GROUP BY period
