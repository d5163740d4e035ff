-- uses: date_readings
SELECT store_id, store_name, store_region, store_type, date AS open_date,
       max(ctrl_timestamp) AS ctrl_timestamp
FROM bronze_stores AS b LEFT JOIN date_readings ON text = b.open_date
WHERE store_id IS NOT NULL AND store_name || store_region || store_type || b.open_date IS NOT NULL
GROUP BY ALL
