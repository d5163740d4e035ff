-- uses: dated_sales, usable_customers
SELECT year, month, segment, count(*) AS sale_count, count(DISTINCT customer_id) AS customer_count,
       CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
FROM (
    SELECT *, coalesce((
        SELECT c.segment FROM usable_customers AS c
        WHERE c.customer_id = s.customer_id AND CAST(c.ctrl_timestamp[:10] AS DATE) <= s.order_date
        ORDER BY c.ctrl_timestamp DESC, c.segment DESC
        LIMIT 1), 'unknown') AS segment
    FROM dated_sales AS s
)
GROUP BY ALL
