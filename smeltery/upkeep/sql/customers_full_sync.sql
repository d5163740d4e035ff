-- uses: customer_lists
WITH newest AS (
    SELECT * EXCLUDE (ctrl_timestamp) FROM customer_lists
    WHERE ctrl_timestamp = (SELECT max(ctrl_timestamp) FROM bronze_customers)
),
stored AS (
    SELECT * EXCLUDE (ctrl_timestamp) FROM customer_lists
    WHERE ctrl_timestamp < (SELECT max(ctrl_timestamp) FROM bronze_customers)
    QUALIFY ctrl_timestamp = max(ctrl_timestamp) OVER (PARTITION BY customer_id)
)
SELECT *, 'unchanged' AS action FROM (FROM newest INTERSECT FROM stored)
UNION ALL
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM stored) THEN 'update' ELSE 'insert' END
FROM (FROM newest EXCEPT FROM stored)
UNION ALL
SELECT *, CASE WHEN EXISTS (FROM newest) THEN 'delete' ELSE 'unchanged' END
FROM stored ANTI JOIN newest USING (customer_id)
