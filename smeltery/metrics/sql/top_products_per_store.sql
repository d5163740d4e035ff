-- uses: dated_sales, current_products
WITH totals AS (
    SELECT store_id, year, product_id, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue,
           CAST(sum(quantity) AS BIGINT) AS units
    FROM dated_sales
    GROUP BY ALL
)
SELECT store_id, year,
       CAST(row_number() OVER (PARTITION BY store_id, year ORDER BY revenue DESC, product_id)
            AS INT) AS position,
       product_id, product_name, revenue, units
FROM totals LEFT JOIN current_products USING (product_id)
QUALIFY position <= 5
