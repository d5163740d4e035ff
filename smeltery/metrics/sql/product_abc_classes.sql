-- uses: dated_sales
WITH totals AS (
    SELECT year, product_id, sum(amount) AS total, greatest(sum(amount), 0) AS earned
    FROM dated_sales
    GROUP BY year, product_id
),
shares AS (
    SELECT year, product_id, CAST(round(total, 2) AS DOUBLE) AS revenue,
           (sum(earned) OVER (PARTITION BY year ORDER BY total DESC)
                - sum(earned) OVER (PARTITION BY year, total))
               / nullif(sum(earned) OVER (PARTITION BY year), 0) AS share_ahead
    FROM totals
)
SELECT *, CASE WHEN share_ahead < 0.8 THEN 'A' WHEN share_ahead < 0.95 THEN 'B' ELSE 'C' END
              AS abc_class
FROM shares
