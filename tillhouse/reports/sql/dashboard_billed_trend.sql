SELECT month_number, month_name, sum(total_value)::DECIMAL(18, 2) AS item_value,
    count(*) AS order_count
FROM fact_orders JOIN dim_time ON order_date_key = date_key AND year_number = 2018
GROUP BY ALL
