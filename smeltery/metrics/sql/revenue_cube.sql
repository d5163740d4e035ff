-- uses: dated_sales, current_products, current_stores
WITH facts AS (
    SELECT year, coalesce(store_region, 'unknown') AS store_region,
           coalesce(category, 'unknown') AS category, customer_id, amount
    FROM dated_sales
    LEFT JOIN current_stores USING (store_id)
    LEFT JOIN current_products USING (product_id)
)
SELECT CAST(grouping(year, store_region, category) AS INT) AS grain, year, store_region, category,
       count(*) AS sale_count, count(DISTINCT customer_id) AS customer_count,
       CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
FROM facts
GROUP BY CUBE (year, store_region, category)
HAVING count(*) > 0
