-- uses: landed_records, date_readings
SELECT DISTINCT record['customer_id'] AS customer_id, record['customer_name'] AS customer_name,
       record['email'] AS email, record['phone'] AS phone, record['city'] AS city,
       record['segment'] AS segment, date AS join_date,
       CASE lower(record['newsletter']) WHEN 'true' THEN true WHEN 'false' THEN false END
           AS newsletter
FROM landed_records LEFT JOIN date_readings ON text = record['join_date']
WHERE file_name = 'customers.csv' AND list_count(map_values(record)) = cardinality(record)
  AND regexp_full_match(record['customer_id'], 'C[0-9]{6}')
