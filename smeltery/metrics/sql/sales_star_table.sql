-- uses: silver_sales, current_customers, current_products, current_stores, silver_calendar
WITH days AS (
    SELECT * FROM silver_calendar
    QUALIFY row_number() OVER (
        PARTITION BY calendar_date
        ORDER BY ctrl_timestamp DESC, fiscal_period DESC, is_holiday DESC) = 1
)
SELECT order_id, order_date, customer_id, product_id, store_id, quantity, revenue, segment,
       category, brand, store_region, fiscal_period, is_holiday
FROM silver_sales
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_products USING (product_id)
LEFT JOIN current_stores USING (store_id)
LEFT JOIN days ON calendar_date = order_date
