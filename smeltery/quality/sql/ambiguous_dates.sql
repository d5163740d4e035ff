WITH readings AS (
    SELECT store_id, CAST(if(isnan(revenue), NULL, revenue) AS DECIMAL(30, 10)) AS amount,
           try_strptime(order_date, '%d/%m/%Y') AS day_first,
           try_strptime(order_date, '%m/%d/%Y') AS month_first
    FROM bronze_sales
    WHERE store_id IS NOT NULL AND regexp_full_match(order_date, '\d\d/\d\d/\d{4}')
),
counts AS (
    SELECT store_id, count(*) FILTER (month_first IS NULL) AS day_first_only,
           count(*) FILTER (day_first IS NULL) AS month_first_only,
           count(*) FILTER (day_first <> month_first) AS ambiguous,
           count(*) FILTER (day_first = month_first) AS same_both_ways,
           CAST(round(coalesce(sum(amount) FILTER (day_first <> month_first), 0), 2) AS DOUBLE)
               AS ambiguous_revenue
    FROM readings
    WHERE coalesce(day_first, month_first) IS NOT NULL
    GROUP BY store_id
)
SELECT *, CASE WHEN day_first_only > month_first_only THEN 'day_first'
               WHEN day_first_only < month_first_only THEN 'month_first'
               ELSE 'undecided' END AS likely_order
FROM counts
