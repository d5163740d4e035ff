-- uses: silver_sales
WITH medians AS (
    SELECT product_id, list(revenue ORDER BY revenue)[(count(*) + 1) // 2] AS median_revenue
    FROM silver_sales
    WHERE revenue > 0
    GROUP BY product_id
)
SELECT order_id, order_date, product_id, store_id, revenue, median_revenue,
       revenue / median_revenue AS ratio
FROM silver_sales JOIN medians USING (product_id)
WHERE revenue > 8 * median_revenue
