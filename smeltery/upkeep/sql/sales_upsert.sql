-- uses: usable_sales
SELECT * EXCLUDE (ctrl_timestamp), min(ctrl_timestamp) OVER (PARTITION BY order_id) AS first_loaded,
       ctrl_timestamp AS last_loaded
FROM usable_sales
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY ctrl_timestamp DESC, order_date DESC NULLS LAST, customer_id DESC, product_id DESC,
             store_id DESC, quantity DESC, unit_price DESC, discount DESC, revenue DESC,
             receipt_ref DESC) = 1
