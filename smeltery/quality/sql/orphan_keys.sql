-- uses: silver_sales, silver_customers, silver_products, silver_stores
SELECT column_name, key_value, count(*) AS sale_count,
       CAST(round(sum(CAST(revenue AS DECIMAL(30, 10))), 2) AS DOUBLE) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (
    SELECT 'customer_id' AS column_name, customer_id AS key_value, revenue, order_date
    FROM silver_sales ANTI JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT 'product_id', product_id, revenue, order_date
    FROM silver_sales ANTI JOIN silver_products USING (product_id)
    UNION ALL
    SELECT 'store_id', store_id::VARCHAR, revenue, order_date
    FROM silver_sales ANTI JOIN silver_stores USING (store_id)
)
GROUP BY ALL
