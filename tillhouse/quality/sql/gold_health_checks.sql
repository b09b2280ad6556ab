SELECT *, if(observed < 100, 'fail', 'pass') AS status
FROM (
    SELECT 'rows_dim_customers' AS check_name, count(*) AS observed FROM dim_customers
    UNION ALL SELECT 'rows_dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'rows_fact_orders', count(*) FROM fact_orders
    UNION ALL SELECT 'rows_silver_payments', count(*) FROM silver_payments
)
UNION ALL
SELECT 'freshness', date_diff('hour', max(ingestion_timestamp), TIMESTAMP '2018-11-01') AS age,
    if(age <= 48, 'pass', 'fail')
FROM raw_orders
UNION ALL
SELECT 'orphan_orders', count(*), if(count(*) > 0, 'warn', 'pass')
FROM fact_orders ANTI JOIN dim_customers USING (customer_key)
