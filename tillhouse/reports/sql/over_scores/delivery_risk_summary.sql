SELECT risk_tier, count(*) AS total_orders, sum(is_late_actual) AS actual_late_orders,
    100 * avg(is_late_actual) AS late_pct, 100 * avg(delay_probability) AS avg_probability_pct
FROM delivery_risk
GROUP BY risk_tier
