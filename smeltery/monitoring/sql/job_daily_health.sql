-- uses: job_runs
SELECT pipeline_name, environment, CAST(make_timestamp(epoch_us(start_time)) AS DATE) AS run_date,
       count(*) AS run_count, count(*) FILTER (failed) AS failed_runs,
       count(*) FILTER (failed) / count(*) AS failure_rate,
       (list(seconds ORDER BY seconds NULLS LAST) FILTER (NOT failed))
           [(count(seconds) FILTER (NOT failed) + 1) // 2] AS median_seconds,
       max(seconds) FILTER (NOT failed) AS max_seconds
FROM job_runs
GROUP BY pipeline_name, environment, run_date
