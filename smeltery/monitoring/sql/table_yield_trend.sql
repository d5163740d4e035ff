-- uses: run_log_append
WITH steps AS (
    SELECT *, TRY_CAST(CAST(info_json -> '$.records_before' AS VARCHAR) AS BIGINT) AS read_count
    FROM run_log_append
),
loads AS (
    SELECT pipeline_name, environment, table_name, run_id, min(start_time) AS start_time,
           max(read_count) AS records_before, max(records_processed) AS records_after
    FROM steps
    WHERE status = 'SUCCESS' AND table_name IS NOT NULL
      AND read_count >= 0 AND records_processed >= 0
    GROUP BY ALL
),
shares AS (
    SELECT *, records_after / nullif(records_before, 0) AS kept_share,
           sum(records_after) OVER recent / nullif(sum(records_before) OVER recent, 0)
               AS usual_share
    FROM loads
    WINDOW recent AS (PARTITION BY pipeline_name, environment, table_name
                      ORDER BY start_time, run_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(kept_share < 0.8 * usual_share, false) AS is_drop FROM shares
