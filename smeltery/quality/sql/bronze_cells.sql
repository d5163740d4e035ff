-- uses: bronze_inventory
-- Every value of every bronze data column as text, null if missing, with its row's gaps.
WITH records AS (
    SELECT 'sales' AS name,
           [order_id, order_date, customer_id, product_id, store_id::VARCHAR, quantity::VARCHAR,
            if(isnan(unit_price), NULL, unit_price)::VARCHAR,
            if(isnan(discount), NULL, discount)::VARCHAR,
            if(isnan(revenue), NULL, revenue)::VARCHAR, receipt_ref] AS texts
    FROM bronze_sales
    UNION ALL
    SELECT 'customers', [customer_id, customer_name, email, phone, city, segment, join_date]
    FROM bronze_customers
    UNION ALL
    SELECT 'products', [product_id, product_name, category, brand,
                        if(isnan(list_price), NULL, list_price)::VARCHAR, last_update]
    FROM bronze_products
    UNION ALL
    SELECT 'stores', [store_id::VARCHAR, store_name, store_region, store_type, open_date]
    FROM bronze_stores
    UNION ALL
    SELECT 'calendar', [calendar_date, fiscal_period, is_holiday::VARCHAR] FROM bronze_calendar
)
SELECT name AS table_name, unnest(data_columns) AS column_name, unnest(texts) AS text,
       len(texts) - list_count(texts) AS gaps
FROM bronze_inventory LEFT JOIN records USING (name)
