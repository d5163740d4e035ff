SELECT coalesce(nullif(e.error_type, ''), 'unknown') AS error_type,
       regexp_replace(regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1),
                                     '''[^'']*''', '<s>', 'g'), '[0-9]+', '<n>', 'g') AS signature,
       count(*) AS error_count, count(DISTINCT run_id) AS run_count,
       count(DISTINCT pipeline_name) AS job_count,
       min(ts_utc) AS first_seen, max(ts_utc) AS last_seen
FROM (SELECT DISTINCT * FROM error_events) AS e
GROUP BY ALL
