-- uses: complete_sales
SELECT * EXCLUDE (failed_columns) FROM complete_sales WHERE failed_columns = ''
