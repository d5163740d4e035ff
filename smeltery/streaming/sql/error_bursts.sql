WITH pauses AS (
    SELECT *, epoch_us(ts_utc) - lag(epoch_us(ts_utc)) OVER (
        PARTITION BY pipeline_name, environment ORDER BY ts_utc) AS pause
    FROM (SELECT DISTINCT run_id, pipeline_name, environment, stage, ts_utc FROM error_events)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 5 * 60 * 1000000) OVER (
        PARTITION BY pipeline_name, environment ORDER BY ts_utc) AS burst
    FROM pauses
)
SELECT pipeline_name, environment, min(ts_utc) AS burst_start, max(ts_utc) AS burst_end,
       count(*) AS error_count
FROM numbered
GROUP BY pipeline_name, environment, burst
HAVING count(*) >= 3
