-- uses: table_settings, bronze_inventory, landed_fields
WITH landed AS (
    SELECT file_name, count(*) FILTER (NOT is_header) AS lines,
           flatten(list([lower(field) FOR field IN fields]) FILTER (is_header)) AS names
    FROM landed_fields
    GROUP BY file_name
),
listed AS (
    SELECT regexp_extract(file_path, '[^/]*$') AS file_name, count(DISTINCT file_path) AS files
    FROM landing_lines
    GROUP BY ALL
)
SELECT table_name, bronze_target_schema || '.' || bronze_table_name AS target,
       coalesce(files, 0) AS files_loaded, coalesce(row_count, 0) AS rows_before,
       coalesce(lines, 0) AS rows_appended,
       coalesce(row_count, 0) + coalesce(lines, 0) AS rows_after,
       coalesce(array_to_string(list_sort([
           added FOR added IN list_distinct(names)
           IF NOT list_contains(coalesce(data_columns, []), added)]), ','), '') AS new_columns
FROM table_settings
LEFT JOIN bronze_inventory ON 'bronze_' || name = bronze_table_name
LEFT JOIN listed ON file_name = lower(table_name) || '.csv'
LEFT JOIN landed USING (file_name)
WHERE source_name = 'retail' AND bronze_target_schema || bronze_table_name IS NOT NULL
