-- uses: silver_sales, silver_customers, silver_products, silver_stores, silver_calendar
-- uses: bronze_inventory
WITH records AS (
    SELECT 'sales' AS name, order_id AS key_value, to_json(t) AS record FROM silver_sales AS t
    UNION ALL SELECT 'customers', customer_id, to_json(t) FROM silver_customers AS t
    UNION ALL SELECT 'products', product_id, to_json(t) FROM silver_products AS t
    UNION ALL SELECT 'stores', store_id::VARCHAR, to_json(t) FROM silver_stores AS t
    UNION ALL SELECT 'calendar', calendar_date::VARCHAR, to_json(t) FROM silver_calendar AS t
),
repeated AS (
    SELECT name, key_value, list(record) AS records
    FROM records
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT name AS table_name, key_value, len(records) AS row_count,
       array_to_string([
           c FOR c IN data_columns
           IF list_unique([coalesce(json_extract(r, c)::VARCHAR, 'null') FOR r IN records]) > 1
       ], ',') AS differing_columns
FROM repeated JOIN bronze_inventory USING (name)
