-- uses: dated_sales
WITH months AS (
    SELECT year, month, round(sum(amount), 2) AS total,
           lag(round(sum(amount), 2)) OVER (ORDER BY year, month) AS previous
    FROM dated_sales
    GROUP BY year, month
)
SELECT year, month, CAST(total AS DOUBLE) AS monthly_revenue,
       CAST(previous AS DOUBLE) AS prev_month_revenue,
       round((total - previous) * 10000 / nullif(previous, 0)) / 100 AS mom_growth_rate
FROM months
