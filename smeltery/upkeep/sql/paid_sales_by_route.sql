-- uses: silver_sales
WITH paid AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY ctrl_timestamp DESC, order_date DESC NULLS LAST, customer_id DESC, product_id DESC,
                 store_id DESC, quantity DESC, unit_price DESC, discount DESC, revenue DESC,
                 receipt_ref DESC) = 1 AS is_current
    FROM silver_sales
    WHERE quantity > 0
)
SELECT route, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       count(*) AS sale_count,
       CAST(round(sum(CAST(revenue AS DECIMAL(30, 10))), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(CAST(quantity * unit_price AS DECIMAL(30, 10))), 2) AS DOUBLE) AS gross_amount
FROM paid, unnest(['batch', 'refresh', 'stream', 'upsert']) AS routes (route)
WHERE route <> 'upsert' OR is_current
GROUP BY ALL
