-- uses: dated_sales
WITH timed AS (
    SELECT product_id, quantity, order_date - (
               SELECT max(order_date) FROM dated_sales
               WHERE customer_id = sale.customer_id AND product_id = sale.product_id
                 AND quantity > 0 AND order_date <= sale.order_date AND sale.quantity < 0
           ) AS waited
    FROM dated_sales AS sale
)
SELECT product_id,
       CAST(sum(greatest(quantity, 0)) AS BIGINT) AS units_sold,
       CAST(sum(greatest(-quantity, 0)) AS BIGINT) AS units_refunded,
       count(*) FILTER (quantity < 0) AS refund_count,
       count(*) FILTER (quantity < 0 AND waited IS NULL) AS unmatched_refunds,
       avg(waited) AS mean_days_to_refund
FROM timed
GROUP BY product_id
HAVING refund_count > 0
