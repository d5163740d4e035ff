-- uses: usable_customers
-- Each customer's greatest usable row in each load.
SELECT * FROM usable_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id, ctrl_timestamp
    ORDER BY customer_name DESC, email DESC, phone DESC, city DESC, segment DESC,
             join_date DESC NULLS LAST) = 1
