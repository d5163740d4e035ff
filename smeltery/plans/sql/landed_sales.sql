-- uses: landed_records
WITH spellings AS (
    SELECT *, '^[+-]?\d+$' AS whole, '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$' AS fractional
    FROM landed_records
    WHERE file_name = 'sales.csv'
)
SELECT record['order_id'] AS order_id, record['order_date'] AS order_date,
       record['customer_id'] AS customer_id, record['product_id'] AS product_id,
       TRY_CAST(regexp_extract(record['store_id'], whole) AS BIGINT) AS store_id,
       TRY_CAST(regexp_extract(record['quantity'], whole) AS INT) AS quantity,
       TRY_CAST(regexp_extract(record['unit_price'], fractional) AS DOUBLE) AS unit_price,
       TRY_CAST(regexp_extract(record['discount'], fractional) AS DOUBLE) AS discount,
       TRY_CAST(regexp_extract(record['revenue'], fractional) AS DOUBLE) AS revenue,
       record['receipt_ref'] AS receipt_ref, record['channel'] AS channel,
       record['coupon_code'] AS coupon_code, file_name AS ctrl_filename, file_path AS ctrl_filepath,
       '2025-02-10 02:00:00' AS ctrl_timestamp
FROM spellings
