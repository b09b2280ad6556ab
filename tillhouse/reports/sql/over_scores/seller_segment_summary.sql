SELECT segment_label, count(*) AS sellers,
    count(*) FILTER (round(risk_score, 4) > 0.5) AS high_risk_sellers,
    sum(s.total_revenue) AS total_revenue, avg(s.total_revenue) AS avg_revenue,
    avg(risk_score) AS avg_risk_score, avg(s.avg_delivery_delay) AS avg_delivery_delay,
    avg(cancellation_rate) AS avg_cancellation_rate
FROM seller_segments AS s
GROUP BY segment_label
