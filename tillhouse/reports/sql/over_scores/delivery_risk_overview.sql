SELECT count(*) AS orders_scored, count(*) FILTER (risk_tier = 'HIGH RISK') AS high_risk_orders,
    100 * avg(is_late_actual) AS late_pct, avg(delay_probability) AS avg_delay_probability
FROM delivery_risk
