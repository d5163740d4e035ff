-- uses: customer_lists
WITH loads AS (
    SELECT ctrl_timestamp, lead(ctrl_timestamp) OVER (ORDER BY ctrl_timestamp) AS next_load
    FROM (SELECT DISTINCT ctrl_timestamp FROM bronze_customers)
),
carried AS (
    SELECT * EXCLUDE (ctrl_timestamp, next_load), next_load AS ctrl_timestamp
    FROM customer_lists JOIN loads USING (ctrl_timestamp)
    WHERE next_load IS NOT NULL
),
changes AS (
    SELECT *, 'insert' AS change_type, '' AS changed_columns
    FROM customer_lists ANTI JOIN carried USING (customer_id, ctrl_timestamp)
    UNION ALL
    SELECT *, 'delete', '' FROM carried ANTI JOIN customer_lists USING (customer_id, ctrl_timestamp)
    UNION ALL
    SELECT n.*, 'update', concat_ws(',',
        CASE WHEN n.customer_name <> o.customer_name THEN 'customer_name' END,
        CASE WHEN n.email <> o.email THEN 'email' END,
        CASE WHEN n.phone <> o.phone THEN 'phone' END,
        CASE WHEN n.city <> o.city THEN 'city' END,
        CASE WHEN n.segment <> o.segment THEN 'segment' END,
        CASE WHEN n.join_date IS DISTINCT FROM o.join_date THEN 'join_date' END) AS differing
    FROM customer_lists AS n JOIN carried AS o USING (customer_id, ctrl_timestamp)
    WHERE differing <> ''
)
SELECT ctrl_timestamp, * EXCLUDE (ctrl_timestamp) FROM changes
