-- uses: silver_customers
SELECT * FROM silver_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY ctrl_timestamp DESC, customer_name DESC, email DESC, phone DESC, city DESC,
             segment DESC, join_date DESC NULLS LAST) = 1
