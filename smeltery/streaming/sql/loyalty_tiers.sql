-- uses: silver_sales
SELECT customer_id, count(*) AS order_count,
       CASE WHEN count(*) >= 15 THEN 'Gold' WHEN count(*) >= 8 THEN 'Silver' ELSE 'Bronze' END
           AS tier,
       list(order_date ORDER BY order_date NULLS LAST)[8] AS silver_since,
       list(order_date ORDER BY order_date NULLS LAST)[15] AS gold_since
FROM (SELECT customer_id, min(order_date) AS order_date
      FROM silver_sales
      GROUP BY customer_id, order_id)
GROUP BY customer_id
