-- uses: dated_sales
WITH buyers AS (
    SELECT store_id,
           CASE WHEN bool_or(year = 2023) AND bool_or(year = 2024) THEN 'retained'
                WHEN bool_or(year = 2023) THEN 'lapsed'
                WHEN bool_or(year = 2024) AND bool_or(year < 2023) THEN 'won_back'
                WHEN bool_or(year = 2024) THEN 'new' END AS movement,
           coalesce(sum(amount) FILTER (year = 2023), 0) AS base,
           coalesce(sum(amount) FILTER (year = 2024), 0) AS following_year
    FROM dated_sales
    GROUP BY store_id, customer_id
)
SELECT store_id, movement, count(*) AS customer_count,
       CAST(round(sum(base), 2) AS DOUBLE) AS base_revenue,
       CAST(round(sum(following_year), 2) AS DOUBLE) AS next_revenue,
       CAST(round(sum(following_year - base), 2) AS DOUBLE) AS revenue_change
FROM buyers
WHERE movement IS NOT NULL
GROUP BY ALL
