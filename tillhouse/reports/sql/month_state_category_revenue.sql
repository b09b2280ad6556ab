WITH baskets AS (
    SELECT last_day(o.order_date_key) AS month_end, customer_state, category_name_english,
        order_key, o.avg_review_score AS score, ifnull(sum(price), 0) AS amount
    FROM fact_order_items
    JOIN orders_with_customer AS o USING (order_key)
    JOIN dim_products USING (product_key)
    WHERE year(o.order_date_key) = 2018
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY sum(amount) DESC, month_end, customer_state NULLS LAST,
        category_name_english)::INT AS list_rank,
    strftime(month_end, '%b') AS month_name, customer_state, category_name_english,
    count(*) AS order_count, sum(amount)::DECIMAL(18, 2) AS revenue,
    (sign(sum(score)) * ((abs(200 * sum(score))::HUGEINT + count(*)) // (2 * count(*))) * 0.01)
        ::DECIMAL(18, 2) AS avg_score
FROM baskets
GROUP BY month_end, customer_state, category_name_english
QUALIFY list_rank <= 50
