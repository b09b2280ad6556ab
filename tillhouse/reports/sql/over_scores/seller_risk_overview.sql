SELECT count(*) AS sellers_scored,
    count(*) FILTER (segment_label = 'Established High-Revenue Seller') AS established_sellers,
    count(*) FILTER (round(risk_score, 4) > 0.5) AS high_risk_sellers,
    avg(risk_score) AS avg_risk_score, sum(s.total_revenue) AS total_revenue
FROM seller_segments AS s
