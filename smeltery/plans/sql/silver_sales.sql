-- uses: usable_sales
SELECT * EXCLUDE (ctrl_timestamp), max(ctrl_timestamp) AS ctrl_timestamp
FROM usable_sales
GROUP BY ALL
