-- uses: bronze_cells
SELECT table_name, column_name, count(gaps) AS row_count,
       count(gaps) - count(text) AS missing_count,
       count(*) FILTER (text IS NULL AND gaps = 1) AS sole_cause_count,
       count(*) FILTER (gaps > 0) AS dropped_rows
FROM bronze_cells
GROUP BY ALL
