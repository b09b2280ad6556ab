WITH delivered AS (
    SELECT customer_key, order_date_key AS d, payment_value,
        count(*) OVER (PARTITION BY customer_key, month(order_date_key)) AS in_month
    FROM fact_orders
    WHERE order_status = 'DELIVERED'
), buyers AS (
    SELECT customer_key, ifnull(DATE '2018-11-01' - max(d), 0)::INT AS recency,
        count(*) AS frequency, sum(payment_value)::DECIMAL(18, 2) AS monetary,
        ifnull(max(d) - min(d), 0)::INT AS span, count(DISTINCT d) AS days, max(in_month) AS peak,
        -- The value in cents is exactly numerator / denominator.
        abs(100 * sum(payment_value))::HUGEINT * if(span > 30, span, 1) AS numerator,
        if(span > 30, 365, 12) AS denominator
    FROM delivered
    GROUP BY customer_key
)
SELECT customer_key, recency, frequency, monetary, monetary::DOUBLE / frequency AS avg_order_value,
    span AS lifespan_days,
    if(span = 0, 0, (20000 * days + span) // (2 * span) * 0.01)::DECIMAL(18, 2)
        AS purchase_regularity,
    (sign(monetary) * 0.01 * (numerator // denominator
        + CASE sign(2 * (numerator % denominator) - denominator)
            WHEN 1 THEN 1 WHEN 0 THEN numerator // denominator % 2 ELSE 0 END))::DECIMAL(18, 2)
        AS predicted_clv,
    days AS distinct_purchase_days, peak AS peak_month_orders, customer_state
FROM buyers JOIN dim_customers USING (customer_key)
