-- uses: complete_sales
WITH fates AS (
    SELECT ctrl_timestamp, revenue,
           CASE WHEN row_number() OVER (
                    PARTITION BY order_id, order_date, customer_id, product_id, store_id, quantity,
                                 unit_price, discount, revenue, receipt_ref
                    ORDER BY ctrl_timestamp) > 1 THEN 'repeat'
                WHEN failed_columns <> '' THEN 'rejected'
                WHEN order_date IS NULL THEN 'undated'
                ELSE 'reported' END AS fate
    FROM complete_sales
    UNION ALL
    SELECT ctrl_timestamp, if(isnan(revenue), NULL, revenue), 'incomplete'
    FROM bronze_sales
    WHERE order_id || order_date || customer_id || product_id || receipt_ref IS NULL
       OR store_id IS NULL OR quantity IS NULL
       OR (isnan(unit_price) OR isnan(discount) OR isnan(revenue)) IS NOT FALSE
)
SELECT ctrl_timestamp, fate, count(*) AS row_count,
       CAST(round(coalesce(sum(CAST(revenue AS DECIMAL(30, 10))), 0), 2) AS DOUBLE) AS revenue
FROM fates
GROUP BY ALL
