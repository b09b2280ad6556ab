-- Every order under 'ALL', and again under its month if it has a date.
SELECT 'ALL' AS period, * FROM fact_orders
UNION ALL
SELECT strftime(order_date_key, '%Y-%m'), * FROM fact_orders WHERE order_date_key IS NOT NULL
