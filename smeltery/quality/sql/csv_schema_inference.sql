-- uses: landed_fields
WITH names AS (
    SELECT file_path, CAST(generate_subscripts(fields, 1) AS INT) AS position,
           unnest(fields) AS column_name
    FROM landed_fields
    WHERE is_header AND ends_with(file_path, '.csv')
),
cells AS (
    SELECT names.*, line_no, nullif(fields[position], '') AS text
    FROM names LEFT JOIN (SELECT * FROM landed_fields WHERE NOT is_header) USING (file_path)
)
SELECT file_path, position, column_name,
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
            ELSE 'string' END AS inferred_type,
       count(text) AS value_count, count(line_no) - count(text) AS null_count
FROM cells
GROUP BY file_path, position, column_name
