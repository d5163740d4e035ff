-- uses: dated_sales
WITH buyers AS (
    SELECT customer_id,
           CAST((SELECT max(order_date) FROM dated_sales) - max(order_date) AS INT) AS recency_days,
           count(DISTINCT order_id) AS order_count,
           CAST(round(sum(amount), 2) AS DOUBLE) AS total_spend
    FROM dated_sales
    GROUP BY customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT)
           AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INT) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INT) AS m_score
FROM buyers
