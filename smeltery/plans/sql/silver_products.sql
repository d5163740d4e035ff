-- uses: date_readings
SELECT product_id, product_name, category, brand, list_price, date AS last_update,
       max(ctrl_timestamp) AS ctrl_timestamp
FROM bronze_products AS b LEFT JOIN date_readings ON text = b.last_update
WHERE product_name || category || brand || b.last_update IS NOT NULL AND NOT isnan(list_price)
  AND regexp_full_match(product_id, 'P[0-9]{4}')
GROUP BY ALL
