-- uses: dated_sales
WITH spells AS (
    SELECT customer_id, order_date AS last_order_date,
           lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS return_date
    FROM (SELECT DISTINCT customer_id, order_date FROM dated_sales)
)
SELECT *, CAST(coalesce(return_date, (SELECT max(order_date) FROM dated_sales)) - last_order_date
               AS INT) AS days_away
FROM spells
WHERE days_away > 90
