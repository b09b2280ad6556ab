SELECT d.date_key, d.revenue,
    avg(e.revenue) FILTER (d.date_key - e.date_key < 7) AS revenue_7d_avg,
    avg(e.revenue) AS revenue_30d_avg
FROM daily_revenue AS d JOIN daily_revenue AS e ON d.date_key - e.date_key BETWEEN 0 AND 29
GROUP BY d.date_key, d.revenue
