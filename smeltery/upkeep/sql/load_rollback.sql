-- uses: usable_sales
WITH sales AS (
    SELECT * EXCLUDE (ctrl_timestamp), count(*) AS copies,
           count(*) FILTER (ctrl_timestamp >= '2024-03-01' AND ctrl_timestamp < '2024-06-01')
               AS lost
    FROM usable_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
           count(*) FILTER (lost = copies) AS sales_removed,
           count(*) FILTER (lost > 0 AND lost < copies) AS sales_kept,
           round(sum(CAST(revenue AS DECIMAL(30, 10))), 2) AS earlier,
           round(sum(CAST(revenue AS DECIMAL(30, 10))) FILTER (lost < copies), 2) AS total
    FROM sales
    GROUP BY ALL
)
SELECT year, month, sales_removed, sales_kept, CAST(earlier AS DOUBLE) AS revenue_before,
       CAST(total AS DOUBLE) AS monthly_revenue, CAST(previous AS DOUBLE) AS prev_month_revenue,
       round((total - previous) * 10000 / nullif(previous, 0)) / 100 AS mom_growth_rate
FROM (
    SELECT *, lag(total) OVER (PARTITION BY total IS NULL ORDER BY year, month) AS previous
    FROM months
)
