WITH spend AS (SELECT customer_key, sum(payment_value) AS paid FROM fact_orders GROUP BY ALL)
SELECT segment_label, count(*) AS customers,
    100 * count(*) / (SELECT count(*) FROM customer_clv) AS customer_pct,
    avg(clv) AS avg_clv, stddev_samp(clv) AS stddev_clv, min(clv) AS min_clv,
    quantile_cont(clv, 0.25) AS q1_clv, median(clv) AS median_clv,
    quantile_cont(clv, 0.75) AS q3_clv, max(clv) AS max_clv,
    avg(monetary) AS avg_monetary, avg(recency) AS avg_recency, sum(paid) AS revenue,
    sum(paid)::DOUBLE / (SELECT sum(paid) FROM spend) AS revenue_share
FROM (SELECT *, predicted_clv::DOUBLE AS clv FROM customer_clv) JOIN spend USING (customer_key)
GROUP BY segment_label
