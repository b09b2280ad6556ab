SELECT review_id, review_score, order_id AS failing_value
FROM silver_reviews LEFT JOIN silver_orders USING (order_id)
WHERE review_score >= 4 AND order_id IS NOT NULL AND order_status IS DISTINCT FROM 'DELIVERED'
