-- uses: table_settings, config_key_rules, bronze_inventory, silver_counts
-- The outcome of each configured table, given that its patterns are the standard key formats.
WITH checked AS (
    SELECT table_name, row_count, kept, rejected,
           coalesce(
               name || bronze_target_schema || silver_target_schema || silver_table_name IS NOT NULL
               AND transformation_function IN (SELECT 'transform_' || name FROM bronze_inventory)
               AND list_has_all(data_columns, coalesce(key_columns, [])), false) AS runs
    FROM table_settings
    LEFT JOIN (SELECT * FROM bronze_inventory JOIN silver_counts USING (name))
        ON 'bronze_' || name = bronze_table_name
    LEFT JOIN (SELECT source_name, table_name, list(column_name) AS key_columns
               FROM config_key_rules GROUP BY ALL) USING (source_name, table_name)
    WHERE source_name = 'retail'
)
SELECT table_name, CASE WHEN runs THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN runs THEN row_count END AS records_before,
       CASE WHEN runs THEN kept END AS records_after,
       CASE WHEN runs THEN rejected END AS records_rejected
FROM checked AS this
WHERE NOT EXISTS (SELECT 1 FROM checked WHERE NOT runs AND table_name < this.table_name)
