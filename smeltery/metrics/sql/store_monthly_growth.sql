-- uses: dated_sales
WITH months AS (
    SELECT store_id, year, month, CAST(round(sum(amount), 2) AS DOUBLE) AS monthly_revenue
    FROM dated_sales
    GROUP BY ALL
),
bases AS (
    SELECT this.*,
           lag(this.monthly_revenue) OVER (
               PARTITION BY this.store_id ORDER BY this.year, this.month) AS prev_month_revenue,
           prior.monthly_revenue AS prior_year_revenue
    FROM months AS this
    LEFT JOIN months AS prior
        ON (prior.store_id, prior.year + 1, prior.month) = (this.store_id, this.year, this.month)
)
SELECT *,
       (monthly_revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) * 100
           AS mom_growth_rate,
       (monthly_revenue - prior_year_revenue) / nullif(prior_year_revenue, 0) * 100
           AS yoy_growth_rate
FROM bases
