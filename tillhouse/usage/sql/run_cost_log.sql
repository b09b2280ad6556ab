SELECT 'warehouse_build' AS query_tag, count(*) AS query_count,
    ifnull(sum(credits_used), 0) AS credits_used
FROM query_history AS statements
WHERE statements.query_tag = 'warehouse_build'
    AND start_time BETWEEN '2018-10-31 23:30:00' AND '2018-11-01'
