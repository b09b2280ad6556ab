WITH buyers AS (
    SELECT customer_key, predicted_clv, sum(payment_value) AS paid
    FROM rfm_features JOIN fact_orders USING (customer_key)
    GROUP BY ALL
)
SELECT range::INT AS threshold, count(customer_key) AS customers_above,
    ifnull(customers_above / nullif((SELECT count(*) FROM buyers), 0), 0) AS customer_share,
    ifnull(sum(paid), 0)::DECIMAL(18, 2) AS revenue_above
FROM range(0, 5001, 50) LEFT JOIN buyers ON predicted_clv >= range
GROUP BY range
