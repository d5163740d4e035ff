-- uses: silver_stores
SELECT * FROM silver_stores
QUALIFY row_number() OVER (
    PARTITION BY store_id
    ORDER BY ctrl_timestamp DESC, store_name DESC, store_region DESC, store_type DESC,
             open_date DESC NULLS LAST) = 1
