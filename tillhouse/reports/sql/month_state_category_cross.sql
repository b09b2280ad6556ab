WITH categories AS (
    SELECT category_name_english, count(*) AS products FROM dim_products GROUP BY ALL
), weighted AS (
    SELECT last_day(order_date_key) AS month_end, customer_state, payment_value,
        avg_review_score AS score,
        unnest((SELECT list(categories) FROM categories), recursive := true)
    FROM orders_with_customer
    WHERE year(order_date_key) = 2018
)
SELECT row_number() OVER (ORDER BY sum(payment_value * products) DESC, month_end,
        customer_state NULLS LAST, category_name_english)::INT AS list_rank,
    strftime(month_end, '%b') AS month_name, customer_state, category_name_english,
    count(*) AS order_count, sum(payment_value * products)::DECIMAL(30, 2) AS revenue,
    (sign(sum(score)) * ((abs(200 * sum(score))::HUGEINT + count(*)) // (2 * count(*))) * 0.01)
        ::DECIMAL(18, 2) AS avg_score
FROM weighted
GROUP BY month_end, customer_state, category_name_english
QUALIFY list_rank <= 50
