SELECT row_number() OVER (ORDER BY s.total_revenue DESC, seller_id) AS list_rank,
    seller_id, seller_city, seller_state, segment_label, risk_score, s.total_revenue
FROM seller_segments AS s JOIN dim_sellers USING (seller_id)
WHERE contains(segment_label, 'High-Risk') OR round(risk_score, 4) > 0.5
QUALIFY list_rank <= 5
