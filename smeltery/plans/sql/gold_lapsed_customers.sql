-- uses: dated_sales, current_customers
SELECT customer_id, customer_name, count(DISTINCT order_id) AS base_orders,
       CAST(round(sum(amount), 2) AS DOUBLE) AS base_revenue, max(order_date) AS last_order_date
FROM dated_sales LEFT JOIN current_customers USING (customer_id)
WHERE year = 2023 AND customer_id NOT IN (SELECT customer_id FROM dated_sales WHERE year = 2024)
GROUP BY ALL
