SELECT run_id, pipeline_name, environment, min(start_time) AS start_time, max(end_time) AS end_time,
       (epoch_us(max(end_time)) - epoch_us(min(start_time))) / 1e6 AS seconds,
       bool_or(status IN ('FAILED', 'FAILURE')) AS failed,
       coalesce(max(cluster_id), 'unknown') AS cluster_id,
       count(*) FILTER (status = 'SUCCESS') AS steps_done
FROM (SELECT DISTINCT * FROM run_log)
GROUP BY run_id, pipeline_name, environment
