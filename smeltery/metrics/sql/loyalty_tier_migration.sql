-- uses: dated_sales
WITH tiers AS (
    SELECT customer_id, year,
           CASE WHEN count(DISTINCT order_id) >= 15 THEN 'Gold'
                WHEN count(DISTINCT order_id) >= 8 THEN 'Silver' ELSE 'Bronze' END AS tier
    FROM dated_sales
    GROUP BY customer_id, year
),
moves AS (
    SELECT coalesce(a.year, b.year - 1) AS from_year, coalesce(a.tier, 'Inactive') AS from_tier,
           coalesce(b.tier, 'Inactive') AS to_tier
    FROM tiers AS a FULL JOIN tiers AS b ON a.customer_id = b.customer_id AND b.year = a.year + 1
)
SELECT *, count(*) AS customer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_year, from_tier) AS share
FROM moves
WHERE from_year IN (SELECT year FROM tiers) AND from_year + 1 IN (SELECT year FROM tiers)
GROUP BY from_year, from_tier, to_tier
