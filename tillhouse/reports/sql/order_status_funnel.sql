SELECT order_status, count(*) AS total_orders, count(*) / sum(count(*)) OVER () AS order_share,
    sum(payment_value)::DECIMAL(18, 2) AS revenue, count(*) FILTER (score > 0) AS reviewed_orders,
    avg(score) FILTER (score > 0) AS avg_review_score,
    avg(delivery_days) FILTER (score > 0) AS avg_delivery_days,
    count(*) FILTER (score > 0 AND score < 3) AS low_review_orders,
    count(*) FILTER (score >= 4) AS high_review_orders,
    high_review_orders / total_orders AS satisfaction_rate
FROM (SELECT * RENAME (avg_review_score AS score) FROM fact_orders)
GROUP BY order_status
