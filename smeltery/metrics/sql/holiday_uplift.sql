-- uses: dated_sales, silver_calendar
WITH days AS (
    SELECT calendar_date AS order_date, is_holiday
    FROM silver_calendar
    WHERE calendar_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY calendar_date ORDER BY ctrl_timestamp DESC, fiscal_period DESC, is_holiday DESC
    ) = 1
),
averages AS (
    SELECT store_id,
           CAST(round(sum(if(is_holiday, amount, 0)), 2) AS DOUBLE)
               / (SELECT nullif(count(*), 0) FROM days WHERE is_holiday) AS revenue_per_holiday,
           CAST(round(sum(if(is_holiday, 0, amount)), 2) AS DOUBLE)
               / (SELECT nullif(count(*), 0) FROM days WHERE NOT is_holiday)
               AS revenue_per_other_day
    FROM dated_sales JOIN days USING (order_date)
    GROUP BY store_id
)
SELECT *, (revenue_per_holiday - revenue_per_other_day) * 100 / nullif(revenue_per_other_day, 0)
              AS uplift
FROM averages
