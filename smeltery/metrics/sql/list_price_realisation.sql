-- uses: dated_sales
WITH prices AS (
    SELECT product_id, CAST(ctrl_timestamp AS DATE) AS loaded_on, list_price, category
    FROM bronze_products
    WHERE product_name || category || brand || last_update IS NOT NULL AND NOT isnan(list_price)
    QUALIFY row_number() OVER (
        PARTITION BY product_id, loaded_on
        ORDER BY ctrl_timestamp DESC, list_price DESC, category DESC
    ) = 1
),
totals AS (
    SELECT year, month, coalesce(category, 'unknown') AS category,
           CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(round(sum(amount), 2) AS DOUBLE) AS revenue,
           CAST(round(sum(quantity * CAST(coalesce(list_price, 0) AS DECIMAL(30, 10))), 2)
                AS DOUBLE)
               AS list_value
    FROM dated_sales AS sale
    ASOF LEFT JOIN prices ON prices.product_id = sale.product_id AND loaded_on <= order_date
    GROUP BY ALL
)
SELECT *, revenue / nullif(list_value, 0) AS realised_share FROM totals
