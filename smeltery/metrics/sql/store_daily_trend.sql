-- uses: dated_sales, silver_calendar
WITH daily AS (
    SELECT store_id, order_date, sum(amount) AS amount FROM dated_sales GROUP BY ALL
),
grid AS (
    SELECT store_id, unnest((SELECT list(DISTINCT calendar_date) FROM silver_calendar
                             WHERE calendar_date IS NOT NULL)) AS calendar_date
    FROM (SELECT DISTINCT store_id FROM daily)
),
sums AS (
    SELECT grid.store_id, calendar_date,
           sum(amount) FILTER (order_date = calendar_date) AS revenue,
           sum(amount) FILTER (order_date > calendar_date - 7) AS revenue_7d,
           sum(amount) FILTER (order_date > calendar_date - 28) AS revenue_28d,
           sum(amount) FILTER (year(order_date) = year(calendar_date)) AS revenue_ytd
    FROM grid
    LEFT JOIN daily ON daily.store_id = grid.store_id
                   AND order_date BETWEEN calendar_date - 366 AND calendar_date
    GROUP BY ALL
)
SELECT store_id, calendar_date, CAST(round(coalesce(COLUMNS('^revenue.*'), 0), 2) AS DOUBLE) AS "\0"
FROM sums
