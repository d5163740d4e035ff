WITH failures AS (
    SELECT DISTINCT run_id, pipeline_name, environment, coalesce(end_time, start_time) AS failed_at
    FROM run_log
    WHERE status IN ('FAILED', 'FAILURE')
)
SELECT DISTINCT f.*, ts_utc AS error_at, stage, error_type
FROM failures AS f
LEFT JOIN error_events AS e
    ON e.run_id = f.run_id
   AND epoch_us(failed_at) - epoch_us(ts_utc) BETWEEN 0 AND 10 * 60 * 1000000
