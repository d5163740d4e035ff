-- uses: silver_sales, quarantine_sales, silver_customers, silver_products, silver_stores
-- uses: silver_calendar, date_readings
-- The rows that each table keeps and rejects under the standard key formats.
SELECT 'sales' AS name, (SELECT count(*) FROM silver_sales) AS kept,
       (SELECT count(*) FROM quarantine_sales) AS rejected
UNION ALL
SELECT 'customers', (SELECT count(*) FROM silver_customers),
       count(DISTINCT (customer_id, customer_name, email, phone, city, segment, date))
FROM bronze_customers LEFT JOIN date_readings ON text = join_date
WHERE customer_name || email || phone || city || segment || join_date IS NOT NULL
  AND NOT regexp_full_match(customer_id, 'C[0-9]{6}')
UNION ALL
SELECT 'products', (SELECT count(*) FROM silver_products),
       count(DISTINCT (product_id, product_name, category, brand, list_price, date))
FROM bronze_products LEFT JOIN date_readings ON text = last_update
WHERE product_name || category || brand || last_update IS NOT NULL AND NOT isnan(list_price)
  AND NOT regexp_full_match(product_id, 'P[0-9]{4}')
UNION ALL SELECT 'stores', count(*), 0 FROM silver_stores
UNION ALL SELECT 'calendar', count(*), 0 FROM silver_calendar
