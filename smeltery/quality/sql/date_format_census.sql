-- uses: bronze_cells, date_readings
SELECT table_name, column_name,
       coalesce(readings.date_format, CASE WHEN text IS NULL THEN 'missing' ELSE 'unreadable' END)
           AS date_format,
       count(*) AS value_count, min(date) AS min_date, max(date) AS max_date
FROM bronze_cells LEFT JOIN date_readings AS readings USING (text)
WHERE contains(column_name, 'date') AND gaps IS NOT NULL
GROUP BY ALL
