-- Every field of every record that loads. A repeated name keeps its last field.
SELECT table_name, source_file, source_row, header[place] AS field_name,
    fields[place] AS field_value
FROM (SELECT *, unnest(generate_series(1, len(header))) AS place FROM landed_files)
JOIN landed_records USING (source_file)
WHERE missing = [] AND source_row > 0 AND header[place] NOT IN header[place + 1:]
