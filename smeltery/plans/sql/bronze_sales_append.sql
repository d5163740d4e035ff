-- uses: landed_sales
SELECT * FROM landed_sales
UNION ALL BY NAME
SELECT * FROM bronze_sales
