-- uses: silver_sales, customer_identity_clusters
WITH linked AS (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY customer_id) AS account_orders
    FROM silver_sales JOIN customer_identity_clusters USING (customer_id)
    WHERE cluster_size > 1
)
SELECT master_id, cluster_size AS account_count, count(DISTINCT order_id) AS order_count,
       CAST(round(sum(CAST(revenue AS DECIMAL(30, 10))), 2) AS DOUBLE) AS total_spend,
       CASE WHEN order_count >= 15 THEN 'Gold' WHEN order_count >= 8 THEN 'Silver'
            ELSE 'Bronze' END AS tier,
       CASE WHEN max(account_orders) >= 15 THEN 'Gold' WHEN max(account_orders) >= 8 THEN 'Silver'
            ELSE 'Bronze' END AS best_account_tier
FROM linked
GROUP BY master_id, cluster_size
