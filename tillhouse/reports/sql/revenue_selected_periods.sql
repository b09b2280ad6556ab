SELECT period, ifnull(sum(payment_value), 0)::DECIMAL(18, 2) AS revenue,
    count(order_id) AS order_count
FROM (VALUES ('MTD', DATE '2018-08-01'), ('QTD', DATE '2018-07-01'), ('YTD', DATE '2018-01-01'),
    ('Last 30 Days', DATE '2018-07-17'), ('All Time', NULL)) AS periods(period, first_day)
LEFT JOIN fact_orders ON first_day IS NULL OR order_date_key BETWEEN first_day AND '2018-08-15'
GROUP BY period
