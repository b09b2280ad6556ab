SELECT 'usage' AS section,
    row_number() OVER (ORDER BY usage_date DESC, warehouse_name NULLS LAST)::INT AS list_rank, *
FROM usage_daily_cost
QUALIFY list_rank <= 7
UNION ALL BY NAME
SELECT 'alert' AS section, row_number() OVER (ORDER BY usage_date DESC)::INT AS list_rank,
    usage_date, window_credits AS credits, window_cost_usd AS cost_usd, alert_severity
FROM usage_budget_status
WHERE alert_severity IS NOT NULL
QUALIFY list_rank <= 5
UNION ALL BY NAME
SELECT 'total' AS section, 1 AS list_rank, ifnull(sum(query_count), 0)::BIGINT AS query_count,
    ifnull(sum(credits), 0) AS credits, ifnull(sum(cost_usd), 0) AS cost_usd
FROM usage_daily_cost
