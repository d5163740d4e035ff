-- uses: quarantine_sales, silver_sales
WITH repaired AS (
    SELECT replace(translate(trim(COLUMNS('^(order|customer|product)_id$'), E' \t\r\n'),
                             'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                   'O', '0') AS "\0",
           order_date, store_id, quantity, unit_price, discount, revenue, receipt_ref
    FROM quarantine_sales
),
recovered AS (
    SELECT *, count(*) AS source_rows
    FROM repaired
    WHERE regexp_full_match(order_id, '0RD[0-9]{8}') AND regexp_full_match(customer_id, 'C[0-9]{6}')
      AND regexp_full_match(product_id, 'P[0-9]{4}')
    GROUP BY ALL
)
SELECT order_id, order_date, * EXCLUDE (order_id, order_date),
       CASE WHEN EXISTS (
           SELECT 1 FROM silver_sales AS s
           WHERE s.order_id = r.order_id AND s.order_date IS NOT DISTINCT FROM r.order_date
             AND s.customer_id = r.customer_id AND s.product_id = r.product_id
             AND s.store_id = r.store_id AND s.quantity = r.quantity
             AND s.unit_price = r.unit_price AND s.discount = r.discount
             AND s.revenue = r.revenue AND s.receipt_ref = r.receipt_ref
       ) THEN 'already_present' ELSE 'inserted' END AS outcome
FROM recovered AS r
