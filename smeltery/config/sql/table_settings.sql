SELECT source_name, table_name,
       max(key_value) FILTER (key_name = 'bronze_target_schema') AS bronze_target_schema,
       max(key_value) FILTER (key_name = 'bronze_table_name') AS bronze_table_name,
       max(key_value) FILTER (key_name = 'silver_target_schema') AS silver_target_schema,
       max(key_value) FILTER (key_name = 'silver_table_name') AS silver_table_name,
       max(key_value) FILTER (key_name = 'transformation_function') AS transformation_function,
       max(key_value) FILTER (key_name = 'primary_key_column') AS primary_key_column,
       max(key_value) FILTER (key_name = 'expected_primary_key_format')
           AS expected_primary_key_format,
       max(key_value) FILTER (key_name = 'foreign_key_columns') AS foreign_key_columns
FROM config_entries
GROUP BY ALL
