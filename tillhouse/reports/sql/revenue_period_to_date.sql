SELECT date_key, paid AS revenue, (sum(paid) OVER m)::DECIMAL(18, 2) AS revenue_mtd,
    (sum(paid) OVER q)::DECIMAL(18, 2) AS revenue_qtd,
    (sum(paid) OVER y)::DECIMAL(18, 2) AS revenue_ytd, order_count,
    (sum(order_count) OVER m)::BIGINT AS orders_mtd,
    (sum(order_count) OVER q)::BIGINT AS orders_qtd,
    (sum(order_count) OVER y)::BIGINT AS orders_ytd
FROM (SELECT *, ifnull(revenue, 0) AS paid FROM daily_revenue)
WINDOW m AS (PARTITION BY year(date_key), month(date_key) ORDER BY date_key),
    q AS (PARTITION BY year(date_key), quarter(date_key) ORDER BY date_key),
    y AS (PARTITION BY year(date_key) ORDER BY date_key)
