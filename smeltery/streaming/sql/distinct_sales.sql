-- uses: silver_sales
SELECT * EXCLUDE (ctrl_timestamp) FROM silver_sales
