WITH amounts AS (
    SELECT *, coalesce(CAST(if(isnan(revenue), NULL, revenue) AS DECIMAL(30, 10)), 0) AS amount
    FROM bronze_sales
),
loads AS (
    SELECT ctrl_filepath, count(DISTINCT ctrl_timestamp) AS load_count,
           min(ctrl_timestamp) AS first_loaded, max(ctrl_timestamp) AS last_loaded,
           count(*) AS row_count, count(DISTINCT amounts) AS distinct_rows, sum(amount) AS loaded
    FROM amounts
    GROUP BY ctrl_filepath
),
data_rows AS (
    SELECT ctrl_filepath, count(*) AS distinct_data_rows, sum(amount) AS once
    FROM (SELECT DISTINCT * EXCLUDE (ctrl_filename, ctrl_timestamp) FROM amounts)
    GROUP BY ctrl_filepath
)
SELECT * EXCLUDE (loaded, once), CAST(round(loaded - once, 2) AS DOUBLE) AS surplus_revenue
FROM loads JOIN data_rows USING (ctrl_filepath)
