-- uses: date_readings
SELECT order_id, date AS order_date, customer_id, product_id, store_id, quantity, unit_price,
       discount, revenue, receipt_ref, ctrl_timestamp,
       concat_ws(',',
           CASE WHEN NOT regexp_full_match(order_id, '0RD[0-9]{8}') THEN 'order_id' END,
           CASE WHEN NOT regexp_full_match(customer_id, 'C[0-9]{6}') THEN 'customer_id' END,
           CASE WHEN NOT regexp_full_match(product_id, 'P[0-9]{4}') THEN 'product_id' END
       ) AS failed_columns
FROM bronze_sales AS b LEFT JOIN date_readings ON text = b.order_date
WHERE order_id || b.order_date || customer_id || product_id || receipt_ref IS NOT NULL
  AND store_id IS NOT NULL AND quantity IS NOT NULL
  AND NOT isnan(unit_price) AND NOT isnan(discount) AND NOT isnan(revenue)
