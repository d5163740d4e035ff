-- uses: dated_sales
WITH delays AS (
    SELECT store_id, CAST(CAST(first_loaded[:10] AS DATE) - order_date AS INT) AS delay
    FROM dated_sales
)
SELECT store_id, count(*) AS sale_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 14) AS late_count,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY store_id
