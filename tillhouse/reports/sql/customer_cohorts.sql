SELECT ifnull(strftime(first_order_date, '%Y-%m'), 'NONE') AS cohort_month, count(*) AS cohort_size,
    count(*) FILTER (total_orders > 1) AS repeat_customers,
    repeat_customers / cohort_size AS repeat_purchase_rate
FROM dim_customers
GROUP BY cohort_month
