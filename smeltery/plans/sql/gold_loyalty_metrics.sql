-- uses: silver_sales, current_customers
WITH totals AS (
    SELECT customer_id, count(DISTINCT order_id) AS order_count,
           CAST(coalesce(round(sum(CAST(revenue AS DECIMAL(30, 10))), 2), 0) AS DOUBLE)
               AS total_spend
    FROM current_customers LEFT JOIN silver_sales USING (customer_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN order_count >= 15 THEN 'Gold' WHEN order_count >= 8 THEN 'Silver'
               WHEN order_count >= 1 THEN 'Bronze' ELSE 'Inactive' END AS tier
FROM totals
