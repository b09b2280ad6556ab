WITH record AS (
    SELECT seller_id, avg(avg_review_score) AS score,
        avg(ifnull(delivery_days - estimated_delivery_days, 0)) AS delay,
        avg(if(order_status IN ('CANCELED', 'UNAVAILABLE'), 100, 0)) AS cancelled
    FROM fact_order_items JOIN fact_orders USING (order_key)
    GROUP BY ALL
)
SELECT seller_id, total_revenue, total_orders, ifnull(score, 3) AS avg_review_score,
    ifnull(delay, 0) AS avg_delivery_delay, ifnull(cancelled, 0) AS cancellation_rate,
    0.4 * (5 - least(5, greatest(1, avg_review_score)))
        + 0.35 * least(30, greatest(0, avg_delivery_delay)) / 30
        + 0.25 * cancellation_rate / 100 AS risk_score
FROM dim_sellers LEFT JOIN record USING (seller_id)
