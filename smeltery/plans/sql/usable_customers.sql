-- uses: date_readings
SELECT customer_id, customer_name, email, phone, city, segment, date AS join_date, ctrl_timestamp
FROM bronze_customers AS b LEFT JOIN date_readings ON text = b.join_date
WHERE customer_name || email || phone || city || segment || b.join_date IS NOT NULL
  AND regexp_full_match(customer_id, 'C[0-9]{6}')
