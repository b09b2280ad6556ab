WITH runs AS (
    SELECT *, unnest([1, 2, 3]) AS run_number, unnest([0, 5, 105]) AS allowed_before,
        unnest([5, 105, 1000105]) AS allowed, if(missing = [], records, 0) AS loadable
    FROM landed_files
)
SELECT run_number, source_file, table_name AS target_table,
    least(loadable, allowed) - least(loadable, allowed_before) AS rows_loaded,
    if(rows_loaded > 0, allowed_before + 1, NULL)::BIGINT AS first_row,
    if(rows_loaded > 0, least(loadable, allowed), NULL) AS last_row,
    least(loadable, allowed) AS rows_total,
    CASE WHEN missing <> [] THEN 'FAILED' WHEN records > allowed THEN 'PARTIAL' ELSE 'SUCCESS' END
        AS status
FROM runs
