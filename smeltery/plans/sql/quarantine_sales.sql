-- uses: complete_sales
SELECT * EXCLUDE (ctrl_timestamp, failed_columns), max(ctrl_timestamp) AS ctrl_timestamp,
       failed_columns
FROM complete_sales
WHERE failed_columns <> ''
GROUP BY ALL
