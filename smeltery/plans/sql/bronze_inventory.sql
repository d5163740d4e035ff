-- The data columns and the size of each bronze table.
SELECT 'sales' AS name, count(*) AS row_count,
       ['order_id', 'order_date', 'customer_id', 'product_id', 'store_id', 'quantity',
        'unit_price', 'discount', 'revenue', 'receipt_ref'] AS data_columns
FROM bronze_sales
UNION ALL
SELECT 'customers', count(*),
       ['customer_id', 'customer_name', 'email', 'phone', 'city', 'segment', 'join_date']
FROM bronze_customers
UNION ALL
SELECT 'products', count(*),
       ['product_id', 'product_name', 'category', 'brand', 'list_price', 'last_update']
FROM bronze_products
UNION ALL
SELECT 'stores', count(*), ['store_id', 'store_name', 'store_region', 'store_type', 'open_date']
FROM bronze_stores
UNION ALL
SELECT 'calendar', count(*), ['calendar_date', 'fiscal_period', 'is_holiday']
FROM bronze_calendar
