-- uses: usable_sales
SELECT * EXCLUDE (ctrl_timestamp),
       CAST(year(order_date) AS INT) AS year,
       CAST(month(order_date) AS INT) AS month,
       CAST(revenue AS DECIMAL(30, 10)) AS amount,
       min(ctrl_timestamp) AS first_loaded
FROM usable_sales
WHERE order_date IS NOT NULL
GROUP BY ALL
