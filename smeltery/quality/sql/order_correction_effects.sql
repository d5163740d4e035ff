-- uses: silver_sales
WITH versions AS (
    SELECT order_date, CAST(revenue AS DECIMAL(30, 10)) AS amount,
           row_number() OVER (
               PARTITION BY order_id
               ORDER BY ctrl_timestamp DESC, order_date DESC NULLS LAST, customer_id DESC,
                        product_id DESC, store_id DESC, quantity DESC, unit_price DESC,
                        discount DESC, revenue DESC
           ) = 1 AS is_newest
    FROM silver_sales
)
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       count(*) AS reported_sales, count(*) FILTER (is_newest) AS corrected_sales,
       CAST(round(sum(amount), 2) AS DOUBLE) AS reported_revenue,
       CAST(round(sum(if(is_newest, amount, 0)), 2) AS DOUBLE) AS corrected_revenue,
       CAST(round(sum(if(is_newest, 0, amount)), 2) AS DOUBLE) AS overstated_by
FROM versions
WHERE order_date IS NOT NULL
GROUP BY ALL
