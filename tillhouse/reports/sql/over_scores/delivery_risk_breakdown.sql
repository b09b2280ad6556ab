WITH scored AS (
    SELECT delivery_risk.*, customer_state AS state,
        ifnull(strftime(date_key, '%Y-%m'), 'NONE') AS month
    FROM delivery_risk JOIN fact_orders USING (order_id)
    LEFT JOIN dim_customers USING (customer_key)
    LEFT JOIN dim_time ON order_date_key = date_key
), cells AS (
    SELECT ifnull(month, 'ALL') AS period, if(grouping(state) = 1, 'all', state) AS customer_state,
        count(*) AS orders_scored,
        count(*) FILTER (risk_tier = 'HIGH RISK') AS high_risk_orders,
        count(*) FILTER (risk_tier = 'MEDIUM RISK') AS medium_risk_orders,
        count(*) FILTER (risk_tier = 'LOW RISK') AS low_risk_orders,
        count(*) FILTER (is_late_actual = 1) AS actual_late_orders,
        avg(delay_probability) AS avg_delay_probability
    FROM scored
    GROUP BY CUBE (month, state)
)
SELECT own.*,
    if(own.period LIKE '%-%', ifnull(earlier.orders_scored, 0), NULL) AS scored_prior_year,
    if(own.period LIKE '%-%', ifnull(earlier.high_risk_orders, 0), NULL) AS high_risk_prior_year
FROM cells AS own LEFT JOIN cells AS earlier
    ON own.customer_state IS NOT DISTINCT FROM earlier.customer_state
    AND earlier.period = (TRY_CAST(own.period[:4] AS INT) - 1)::TEXT || own.period[5:]
