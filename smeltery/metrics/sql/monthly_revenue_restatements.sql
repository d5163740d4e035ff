-- uses: dated_sales
SELECT year, month, first_loaded AS ctrl_timestamp, count(*) AS sales_added,
       CAST(round(sum(amount), 2) AS DOUBLE) AS revenue_added,
       CAST(round(sum(sum(amount)) OVER (PARTITION BY year, month ORDER BY first_loaded), 2)
            AS DOUBLE) AS revenue_to_date
FROM dated_sales
GROUP BY year, month, first_loaded
