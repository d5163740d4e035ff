WITH framed AS (
    SELECT *, regexp_extract(
        [line FOR line IN string_split(traceback, chr(10))
         IF regexp_full_match(line, '  File "[^"]*", line [0-9]+, in .*')][-1],
        '  File "([^"]*)", line ([0-9]+), in (.*)', ['file', 'line', 'function']) AS frame,
        [CASE WHEN length(text) > 20000 THEN left(text, 20000) || '...<truncated>' ELSE text END
         FOR text IN [nullif(error_message, ''), nullif(record, ''), traceback, cause_traceback,
                      context_traceback]] AS cut
    FROM error_events
)
SELECT ts_utc, run_id, pipeline_name, environment, nullif(cluster_id, '') AS cluster_id, stage,
       nullif(error_type, '') AS error_type, cut[1] AS error_message, cut[2] AS record,
       cut[3] AS traceback, cut[4] AS cause_traceback, cut[5] AS context_traceback,
       frame.file AS file, frame.line AS line, frame.function AS function,
       nullif(nullif(extra_ctx, ''), '{}') AS extra_ctx
FROM framed
