-- uses: landed_fields
WITH files AS (
    SELECT file_name[:-5] AS table_name, * FROM landed_fields
    WHERE file_name IN ('sales.csv', 'customers.csv', 'products.csv', 'stores.csv', 'calendar.csv')
),
headers AS (
    SELECT table_name, file_path, [lower(name) FOR name IN fields] AS names
    FROM files
    WHERE is_header
),
lines AS (
    SELECT table_name, names, fields FROM files JOIN headers USING (table_name, file_path)
    WHERE NOT is_header
),
cells AS (
    SELECT table_name, column_name, names,
           nullif(fields[list_position(names, column_name)], '') AS text
    FROM (SELECT DISTINCT table_name, unnest(names) AS column_name FROM headers)
    LEFT JOIN lines USING (table_name)
)
SELECT table_name, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN count(text) = count(TRY_CAST(regexp_extract(text, '^[+-]?\d+$') AS INT)) THEN 'int'
            WHEN count(text) = count(TRY_CAST(regexp_extract(text, '^[+-]?\d+$') AS BIGINT))
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN'))
                THEN 'double'
            WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            WHEN count(text) = count(TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE))
                THEN 'date'
            WHEN count(text) = count(TRY_CAST(
                regexp_extract(text, '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?$')
                AS TIMESTAMP)) THEN 'timestamp'
            ELSE 'string' END AS stored_type,
       count(text) AS value_count, count(names) - count(text) AS null_count,
       CASE WHEN stored_type IN ('int', 'bigint', 'double')
            THEN fsum(TRY_CAST(nullif(text, 'NaN') AS DOUBLE)) END AS value_sum
FROM cells
GROUP BY table_name, column_name
