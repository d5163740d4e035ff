-- uses: silver_sales
WITH priced AS (
    SELECT *, quantity * unit_price * (1 - discount) AS expected FROM silver_sales
)
SELECT store_id,
       CASE WHEN revenue = 0 THEN 'zero'
            WHEN abs(revenue + expected) <= 0.01 THEN 'sign'
            WHEN abs(revenue - quantity * unit_price) <= 0.01 THEN 'discount_ignored'
            WHEN least(abs(revenue / 10 - expected), abs(revenue / 100 - expected),
                       abs(revenue / 1000 - expected)) <= 0.01 THEN 'decimal_point'
            ELSE 'other' END AS fault,
       count(*) AS sale_count,
       CAST(round(sum(CAST(revenue AS DECIMAL(30, 10))), 2) AS DOUBLE) AS recorded_revenue,
       CAST(round(sum(CAST(expected AS DECIMAL(30, 10))), 2) AS DOUBLE) AS expected_revenue
FROM priced
WHERE abs(revenue - expected) > 0.01
GROUP BY ALL
