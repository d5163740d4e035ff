-- uses: table_settings
WITH lists AS (
    SELECT source_name, table_name,
           TRY_CAST(TRY_CAST(foreign_key_columns AS JSON) -> '$.column_name' AS JSON[]) AS names,
           TRY_CAST(TRY_CAST(foreign_key_columns AS JSON) -> '$.expected_format' AS JSON[])
               AS patterns
    FROM table_settings
),
rules AS (
    SELECT source_name, table_name, primary_key_column AS column_name,
           expected_primary_key_format AS pattern, 'primary' AS key_role, 0 AS place
    FROM table_settings
    UNION ALL
    SELECT source_name, table_name, names[place] ->> '$', patterns[place] ->> '$', 'foreign', place
    FROM (SELECT *, unnest(generate_series(1, least(len(names), len(patterns)))) AS place
          FROM lists
          WHERE len([1 FOR item IN names || patterns IF json_type(item) <> 'VARCHAR']) = 0)
)
SELECT * EXCLUDE (place)
FROM rules
WHERE column_name IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY source_name, table_name, column_name)
