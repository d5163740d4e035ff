-- uses: silver_sales
SELECT DISTINCT receipt_ref, product_id FROM silver_sales WHERE quantity > 0
