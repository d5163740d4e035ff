-- uses: landed_fields, bronze_inventory
WITH headers AS (
    SELECT file_path, name AS table_name, data_columns, [lower(f) FOR f IN fields] AS names
    FROM landed_fields JOIN bronze_inventory ON file_name = name || '.csv'
    WHERE is_header
),
compared AS (
    SELECT *, [list_position(names, c) FOR c IN data_columns IF list_contains(names, c)] AS places
    FROM headers
)
SELECT file_path, table_name,
       coalesce(array_to_string(list_sort(
           [c FOR c IN list_distinct(names) IF NOT list_contains(data_columns, c)]), ','), '')
           AS added_columns,
       coalesce(array_to_string(list_sort(
           [c FOR c IN data_columns IF NOT list_contains(names, c)]), ','), '') AS missing_columns,
       places <> list_sort(places) AS reordered
FROM compared
