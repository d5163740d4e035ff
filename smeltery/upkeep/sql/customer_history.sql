-- uses: customer_lists
WITH openings AS (
    SELECT * FROM customer_lists
    QUALIFY lag([city, segment]) OVER (PARTITION BY customer_id ORDER BY ctrl_timestamp)
        IS DISTINCT FROM [city, segment]
)
SELECT customer_id, CAST(row_number() OVER in_order AS INT) AS version, city, segment,
       ctrl_timestamp AS valid_from, lead(ctrl_timestamp) OVER in_order AS valid_to,
       lead(ctrl_timestamp) OVER in_order IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY customer_id ORDER BY ctrl_timestamp)
