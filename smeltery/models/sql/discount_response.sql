-- uses: silver_sales
SELECT product_id, count(*) AS sale_count, regr_intercept(quantity, discount) AS base_quantity,
       regr_intercept(quantity, discount) + 0.2 * regr_slope(quantity, discount) AS promo_quantity
FROM silver_sales
WHERE quantity > 0
GROUP BY product_id
HAVING count(*) >= 10 AND count(DISTINCT discount) >= 2
