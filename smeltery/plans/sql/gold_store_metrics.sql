-- uses: silver_sales, current_stores
WITH totals AS (
    SELECT store_id, store_name,
           CAST(coalesce(round(sum(CAST(revenue AS DECIMAL(30, 10))), 2), 0) AS DOUBLE)
               AS total_revenue,
           count(DISTINCT order_id) AS order_count
    FROM current_stores LEFT JOIN silver_sales USING (store_id)
    GROUP BY ALL
)
SELECT *, coalesce(total_revenue / nullif(order_count, 0), 0) AS avg_order_value,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INT) AS revenue_rank
FROM totals
