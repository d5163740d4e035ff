-- uses: job_runs
WITH raised AS (
    SELECT run_id, pipeline_name, environment, count(*) AS error_count,
           first(stage ORDER BY ts_utc DESC, stage DESC) AS last_error_stage
    FROM (SELECT DISTINCT * FROM error_events)
    GROUP BY ALL
)
SELECT run_id, pipeline_name, environment,
       CASE failed WHEN true THEN 'FAILED' WHEN false THEN 'SUCCESS' ELSE 'UNLOGGED' END AS status,
       start_time, end_time, seconds AS duration_seconds, coalesce(steps_done, 0) AS steps_done,
       coalesce(error_count, 0) AS error_count, last_error_stage
FROM job_runs FULL JOIN raised USING (run_id, pipeline_name, environment)
