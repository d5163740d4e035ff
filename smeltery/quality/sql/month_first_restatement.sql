-- uses: ambiguous_dates, date_readings
WITH affected AS (
    SELECT (order_id, customer_id, product_id, quantity, unit_price, discount, receipt_ref) AS sale,
           store_id, revenue, date AS date_as_read,
           CASE WHEN date_format = 'dd/MM/yyyy' AND day(date) <= 12
                THEN make_date(year(date), day(date), month(date)) ELSE date END AS date_as_meant
    FROM bronze_sales JOIN date_readings ON text = order_date
    WHERE store_id IN (SELECT store_id FROM ambiguous_dates WHERE likely_order = 'month_first')
      AND regexp_full_match(order_id, '0RD[0-9]{8}') AND regexp_full_match(customer_id, 'C[0-9]{6}')
      AND regexp_full_match(product_id, 'P[0-9]{4}')
      AND quantity IS NOT NULL AND receipt_ref IS NOT NULL
      AND NOT isnan(unit_price) AND NOT isnan(discount) AND NOT isnan(revenue)
),
both_ways AS (
    SELECT *, CAST(revenue AS DECIMAL(30, 10)) AS amount
    FROM (SELECT sale, store_id, revenue, date_as_read AS date, false AS meant FROM affected
          UNION SELECT sale, store_id, revenue, date_as_meant, true FROM affected)
)
SELECT store_id, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       count(*) FILTER (NOT meant) AS reported_sales, count(*) FILTER (meant) AS corrected_sales,
       CAST(round(sum(if(meant, 0, amount)), 2) AS DOUBLE) AS reported_revenue,
       CAST(round(sum(if(meant, amount, 0)), 2) AS DOUBLE) AS corrected_revenue,
       CAST(round(sum(if(meant, -amount, amount)), 2) AS DOUBLE) AS overstated_by
FROM both_ways
GROUP BY ALL
