-- uses: job_runs
WITH numbered AS (
    SELECT *, row_number() OVER job AS place, lag(failed, 1, false) OVER job AS follows_failure
    FROM job_runs
    WINDOW job AS (PARTITION BY pipeline_name, environment ORDER BY start_time, run_id)
),
ahead AS (
    SELECT *, min(start_time) FILTER (NOT failed) OVER later AS recovered_at,
           coalesce(min(place) FILTER (NOT failed) OVER later, max(place) OVER later + 1) AS ending
    FROM numbered
    WINDOW later AS (PARTITION BY pipeline_name, environment
                     ORDER BY place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT pipeline_name, environment, run_id AS first_run_id, start_time AS failed_from,
       ending - place AS failed_runs, recovered_at,
       (epoch_us(recovered_at) - epoch_us(start_time)) / 1e6 AS recovery_seconds
FROM ahead
WHERE failed AND NOT follows_failure
