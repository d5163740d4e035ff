-- uses: silver_products
SELECT * FROM silver_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY ctrl_timestamp DESC, product_name DESC, category DESC, brand DESC, list_price DESC,
             last_update DESC NULLS LAST) = 1
