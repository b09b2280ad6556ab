WITH fields AS (
    SELECT DISTINCT table_name, unnest(json_keys(document)) AS column_name FROM raw_records
), cells AS (
    SELECT table_name, column_name, document ->> column_name AS value
    FROM raw_records JOIN fields USING (table_name)
)
SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(value) AS null_count,
    ((20000 * null_count + total_rows) // (2 * total_rows) * 0.01)::DECIMAL(5, 2) AS null_rate,
    count(DISTINCT value) AS distinct_count,
    min(length(value))::INT AS min_length, max(length(value))::INT AS max_length
FROM cells
GROUP BY table_name, column_name
