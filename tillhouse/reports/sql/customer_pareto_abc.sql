SELECT customer_id, total_spent AS revenue, rank() OVER best AS revenue_rank,
    ifnull((sum(total_spent) OVER best)::DOUBLE / nullif(sum(total_spent) OVER (), 0), 0)
        AS cumulative_share,
    CASE WHEN cumulative_share > 0.95 THEN 'C - Low Value'
        WHEN cumulative_share > 0.8 THEN 'B - Medium Value' ELSE 'A - High Value' END AS abc_class,
    revenue_rank <= (count(*) OVER () + 2) // 5 AS in_top_20_pct
FROM dim_customers
WINDOW best AS (ORDER BY total_spent DESC)
