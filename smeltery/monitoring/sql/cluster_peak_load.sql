-- uses: job_runs
WITH changes AS (
    SELECT cluster_id, instant, sum(step) AS step, count(*) FILTER (step = 1) AS starts
    FROM (SELECT cluster_id, unnest([start_time, end_time]) AS instant, unnest([1, -1]) AS step
          FROM job_runs WHERE end_time > start_time)
    GROUP BY ALL
),
sweep AS (
    SELECT *, sum(step) OVER timeline AS active,
           epoch_us(lead(instant) OVER timeline) - epoch_us(instant) AS micros
    FROM changes
    WINDOW timeline AS (PARTITION BY cluster_id ORDER BY instant)
)
SELECT cluster_id, CAST(sum(starts) AS BIGINT) AS run_count,
       CAST(max(active) AS BIGINT) AS peak_runs,
       first(instant ORDER BY active DESC, instant) AS peak_at,
       sum(micros) FILTER (active > 0) / 1e6 AS busy_seconds
FROM sweep
GROUP BY cluster_id
