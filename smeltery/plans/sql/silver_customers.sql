-- uses: usable_customers
SELECT * EXCLUDE (ctrl_timestamp), max(ctrl_timestamp) AS ctrl_timestamp
FROM usable_customers
GROUP BY ALL
