-- uses: dated_sales
WITH members AS (
    SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
    FROM dated_sales
    GROUP BY ALL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INT) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
FROM dated_sales JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
