WITH spend AS (SELECT customer_key, sum(payment_value) AS paid FROM fact_orders GROUP BY ALL)
SELECT segment_label, count(*) AS customers, avg(predicted_clv) AS avg_clv,
    avg(freight_ratio) AS avg_freight_ratio, avg(s.avg_installments) AS avg_installments,
    sum(paid) AS revenue,
    row_number() OVER (ORDER BY count(*) DESC, segment_label) = 1 AS is_largest
FROM customer_segments AS s JOIN spend USING (customer_key)
GROUP BY segment_label
