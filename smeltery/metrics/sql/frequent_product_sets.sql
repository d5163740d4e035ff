-- uses: basket_items
WITH RECURSIVE needed AS (
    SELECT greatest(3, count(DISTINCT receipt_ref) / 5000) AS baskets FROM basket_items
),
occurrences AS (
    SELECT receipt_ref, product_id AS product_ids, product_id AS last_id, 1 AS set_size,
           count(*) OVER (PARTITION BY product_id) AS basket_count
    FROM basket_items
    UNION ALL
    SELECT o.receipt_ref, product_ids || ',' || product_id, product_id, set_size + 1,
           count(*) OVER (PARTITION BY product_ids, product_id)
    FROM occurrences AS o
    JOIN basket_items AS i ON i.receipt_ref = o.receipt_ref AND product_id > last_id
    WHERE basket_count >= (SELECT baskets FROM needed)
)
SELECT DISTINCT product_ids, set_size, basket_count
FROM occurrences
WHERE set_size > 1 AND basket_count >= (SELECT baskets FROM needed)
