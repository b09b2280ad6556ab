WITH bins AS (
    SELECT range AS bin_number, range * 0.025 AS lower_bound, lower_bound + 0.025 AS upper_bound
    FROM range(40)
)
SELECT bins.*, count(order_id) AS order_count
FROM bins
LEFT JOIN delivery_risk
    ON delay_probability >= lower_bound AND (delay_probability < upper_bound OR bin_number = 39)
GROUP BY ALL
