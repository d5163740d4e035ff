-- uses: usable_customers
WITH RECURSIVE contacts AS (
    SELECT customer_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM usable_customers
    WHERE contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM usable_customers
    WHERE length(digits) >= 7
),
reachable AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM usable_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable AS r
    JOIN contacts AS a ON a.customer_id = r.other
    JOIN contacts AS b ON b.contact = a.contact
)
SELECT customer_id, min(other) AS master_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
