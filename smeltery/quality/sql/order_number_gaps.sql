-- uses: silver_sales
WITH numbers AS (
    SELECT number, lead(number) OVER (ORDER BY number) AS successor
    FROM (SELECT DISTINCT CAST(right(order_id, 8) AS BIGINT) AS number FROM silver_sales)
)
SELECT number + 1 AS gap_start, successor - 1 AS gap_end, successor - number - 1 AS missing_orders
FROM numbers
WHERE successor > number + 1
