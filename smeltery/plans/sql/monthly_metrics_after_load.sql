-- uses: bronze_sales_append, date_readings
-- The monthly report once the landed files are loaded, given the standard key formats.
WITH sales AS (
    SELECT DISTINCT order_id, date, customer_id, product_id, store_id, quantity, unit_price,
                    discount, revenue, receipt_ref
    FROM bronze_sales_append JOIN date_readings ON text = order_date
    WHERE regexp_full_match(order_id, '0RD[0-9]{8}') AND regexp_full_match(customer_id, 'C[0-9]{6}')
      AND regexp_full_match(product_id, 'P[0-9]{4}')
      AND store_id IS NOT NULL AND quantity IS NOT NULL AND receipt_ref IS NOT NULL
      AND NOT isnan(unit_price) AND NOT isnan(discount) AND NOT isnan(revenue)
),
months AS (
    SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
           round(sum(CAST(revenue AS DECIMAL(30, 10))), 2) AS total
    FROM sales
    GROUP BY ALL
)
SELECT year, month, CAST(total AS DOUBLE) AS monthly_revenue,
       CAST(previous AS DOUBLE) AS prev_month_revenue,
       round((total - previous) * 10000 / nullif(previous, 0)) / 100 AS mom_growth_rate
FROM (SELECT *, lag(total) OVER (ORDER BY year, month) AS previous FROM months)
