-- uses: gold_monthly_metrics, dated_sales
SELECT *
FROM gold_monthly_metrics
JOIN (
    SELECT year, month,
           CAST(round(sum(amount) FILTER (first_loaded < '2024-10-01 00:00:00'), 2) AS DOUBLE)
               AS revenue_before,
           count(*) FILTER (first_loaded >= '2024-10-01 00:00:00') AS sales_added
    FROM dated_sales
    GROUP BY year, month
) USING (year, month)
