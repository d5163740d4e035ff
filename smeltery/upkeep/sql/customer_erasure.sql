-- uses: silver_sales, quarantine_sales, silver_customers, date_readings
WITH quarantine_customers AS (
    SELECT DISTINCT customer_id, customer_name, email, phone, city, segment, date
    FROM bronze_customers LEFT JOIN date_readings ON text = join_date
    WHERE customer_name || email || phone || city || segment || join_date IS NOT NULL
      AND NOT regexp_full_match(customer_id, 'C[0-9]{6}')
),
listed AS (
    SELECT 'silver_sales' AS table_name, customer_id, revenue, year(order_date) AS year
    FROM silver_sales
    UNION ALL SELECT 'bronze_sales', customer_id, revenue, NULL FROM bronze_sales
    UNION ALL SELECT 'quarantine_sales', customer_id, revenue, NULL FROM quarantine_sales
    UNION ALL SELECT 'bronze_customers', customer_id, NULL, NULL FROM bronze_customers
    UNION ALL SELECT 'silver_customers', customer_id, NULL, NULL FROM silver_customers
    UNION ALL SELECT 'quarantine_customers', customer_id, NULL, NULL FROM quarantine_customers
    UNION ALL SELECT 'requests', customer_id, NULL, NULL FROM erasure_requests
),
repaired AS (
    SELECT *, replace(translate(trim(customer_id, E' \t\r\n'), 'co', 'CO'), 'O', '0') AS meant
    FROM listed
),
wanted AS (
    SELECT DISTINCT meant, true AS erased FROM repaired
    WHERE table_name = 'requests' AND regexp_full_match(meant, 'C[0-9]{6}') AND meant <> 'C000000'
),
kept AS (
    SELECT table_name, year, CAST(if(isnan(revenue), NULL, revenue) AS DECIMAL(30, 10)) AS amount,
           CASE WHEN erased IS NULL THEN customer_id WHEN customer_id = meant THEN 'C000000'
                ELSE 'ERASED' END AS customer_id
    FROM repaired LEFT JOIN wanted USING (meant)
    WHERE table_name LIKE '%sales' OR table_name LIKE '%customers' AND erased IS NULL
),
buyers AS (
    SELECT customer_id, sum(amount) AS spend, sum(amount) FILTER (year = 2023) AS base,
           count(*) FILTER (year = 2024) AS later
    FROM kept
    WHERE table_name = 'silver_sales'
    GROUP BY customer_id
),
remaining AS (
    SELECT table_name, customer_id, amount FROM kept
    UNION ALL
    SELECT 'gold_lapsed_customers', customer_id, base FROM buyers
    WHERE base IS NOT NULL AND later = 0
    UNION ALL
    SELECT DISTINCT 'gold_loyalty_metrics', customer_id, spend
    FROM kept LEFT JOIN buyers USING (customer_id)
    WHERE table_name = 'silver_customers'
)
SELECT table_name, customer_id, count(*) AS row_count,
       CAST(round(coalesce(sum(amount), 0), 2) AS DOUBLE) AS revenue
FROM remaining
GROUP BY ALL
