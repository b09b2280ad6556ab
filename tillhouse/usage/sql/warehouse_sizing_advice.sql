SELECT warehouse_name, warehouse_size, count(*) AS query_count,
    ifnull(avg(total_elapsed_time / 1000), 0) AS avg_elapsed_sec,
    ifnull(avg(queued_overload_time / 1000), 0) AS avg_queue_sec,
    ifnull(max(query_load_percent), 0) AS max_load_pct,
    CASE WHEN avg_queue_sec > 30 THEN 'scale_up'
        WHEN nullif(max_load_pct, 0) < 30 THEN 'scale_down' ELSE 'keep_current' END
        AS recommendation
FROM query_history
WHERE warehouse_name IS NOT NULL AND start_time BETWEEN '2018-10-25' AND '2018-11-01'
GROUP BY warehouse_name, warehouse_size
