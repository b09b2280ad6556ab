WITH located AS (
    SELECT fact_orders.*, customer_state
    FROM fact_orders LEFT JOIN dim_customers USING (customer_key)
), selected AS (
    SELECT 'closed' AS selection,
        order_date_key BETWEEN '2017-07-01' AND '2018-06-30' AS in_range, *
    FROM located WHERE order_status IN ('DELIVERED', 'CANCELED')
    UNION ALL
    SELECT 'regional', order_date_key BETWEEN '2016-10-15' AND '2018-08-31', *
    FROM located WHERE customer_state IN ('QR', 'TB')
), placed AS (
    SELECT selection, payment_value, total_value, 'month' AS panel,
        strftime(order_date_key, '%Y-%m') AS bucket
    FROM selected WHERE year(order_date_key) = 2018
    UNION ALL
    SELECT selection, payment_value, total_value,
        unnest(['customer_state', 'order_status', 'payment_type', 'avg_review_score',
            'max_installments']),
        unnest([customer_state, order_status, payment_type, avg_review_score::TEXT,
            max_installments::TEXT])
    FROM selected WHERE in_range
), totals AS (
    SELECT selection, panel, bucket, count(*) AS order_count,
        sum(payment_value)::DECIMAL(18, 2) AS revenue,
        sum(total_value)::DECIMAL(18, 2) AS item_value, avg(payment_value) AS avg_order_value
    FROM placed WHERE bucket IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM totals
QUALIFY CASE panel
    WHEN 'customer_state'
        THEN rank() OVER (PARTITION BY selection, panel ORDER BY revenue DESC, bucket) <= 10
    WHEN 'max_installments'
        THEN rank() OVER (PARTITION BY selection, panel ORDER BY TRY_CAST(bucket AS INT)) <= 12
    ELSE true END
