WITH days AS (
    SELECT start_time::DATE AS usage_date, sum(ifnull(credits_used, 0)) AS day_credits
    FROM query_history
    GROUP BY ALL
)
SELECT days.usage_date, days.day_credits,
    sum(earlier.day_credits) FILTER (days.usage_date - earlier.usage_date < 30) AS window_credits,
    3 * window_credits AS window_cost_usd, 100 * window_credits / 20 AS budget_used_pct,
    CASE WHEN budget_used_pct > 100 THEN 'over_budget' WHEN budget_used_pct > 75 THEN 'warning'
        ELSE 'healthy' END AS status,
    CASE WHEN budget_used_pct >= 100 THEN 'critical' WHEN budget_used_pct > 75 THEN 'warning' END
        AS alert_severity,
    sum(earlier.day_credits) AS total_credits, 3 * total_credits AS total_cost_usd
FROM days JOIN days AS earlier ON earlier.usage_date <= days.usage_date
GROUP BY days.usage_date, days.day_credits
