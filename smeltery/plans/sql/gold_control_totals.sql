-- uses: gold_monthly_metrics, gold_lapsed_customers, gold_store_metrics, gold_loyalty_metrics
SELECT table_name, 'SUCCESS' AS status, row_count, round(coalesce(total, 0), 2) AS control_total
FROM (
    SELECT 'monthly_metrics' AS table_name, count(*) AS row_count, sum(monthly_revenue) AS total
    FROM gold_monthly_metrics
    UNION ALL SELECT 'lapsed_customers', count(*), sum(base_revenue) FROM gold_lapsed_customers
    UNION ALL SELECT 'store_metrics', count(*), sum(total_revenue) FROM gold_store_metrics
    UNION ALL SELECT 'loyalty_metrics', count(*), sum(total_spend) FROM gold_loyalty_metrics
)
