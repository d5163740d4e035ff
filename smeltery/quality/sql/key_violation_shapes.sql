WITH failing AS (
    SELECT 'order_id' AS column_name, order_id AS text FROM bronze_sales
    WHERE NOT regexp_full_match(order_id, '0RD[0-9]{8}')
    UNION ALL
    SELECT 'customer_id', customer_id FROM bronze_sales
    WHERE NOT regexp_full_match(customer_id, 'C[0-9]{6}')
    UNION ALL
    SELECT 'product_id', product_id FROM bronze_sales
    WHERE NOT regexp_full_match(product_id, 'P[0-9]{4}')
)
SELECT column_name,
       coalesce(array_to_string([
           CASE WHEN c BETWEEN '0' AND '9' THEN '9' WHEN c BETWEEN 'A' AND 'Z' THEN 'A'
                WHEN c BETWEEN 'a' AND 'z' THEN 'a' WHEN ascii(c) IN (9, 10, 13, 32) THEN '_'
                ELSE '?' END
           FOR c IN regexp_extract_all(text, '(?s).')], ''), '') AS shape,
       count(*) AS row_count, count(DISTINCT text) AS distinct_values, min(text) AS example
FROM failing
GROUP BY ALL
