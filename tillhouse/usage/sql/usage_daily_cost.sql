SELECT start_time::DATE AS usage_date, warehouse_name, count(*) AS query_count,
    sum(ifnull(credits_used, 0)) AS credits, 3 * credits AS cost_usd
FROM query_history
WHERE start_time BETWEEN '2018-10-02' AND '2018-11-01'
GROUP BY usage_date, warehouse_name
