-- uses: table_settings
SELECT source_name, table_name,
       'lake.' || bronze_target_schema || '.' || bronze_table_name AS bronze_path,
       'lake.' || silver_target_schema || '.' || silver_table_name AS silver_path,
       transformation_function, primary_key_column, expected_primary_key_format,
       concat_ws(',',
           CASE WHEN bronze_table_name IS NULL THEN 'bronze_table_name' END,
           CASE WHEN bronze_target_schema IS NULL THEN 'bronze_target_schema' END,
           CASE WHEN primary_key_column IS NULL THEN 'primary_key_column' END,
           CASE WHEN silver_table_name IS NULL THEN 'silver_table_name' END,
           CASE WHEN silver_target_schema IS NULL THEN 'silver_target_schema' END,
           CASE WHEN transformation_function IS NULL THEN 'transformation_function' END
       ) AS missing_keys
FROM table_settings
