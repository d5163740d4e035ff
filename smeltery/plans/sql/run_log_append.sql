-- Covers the escapes \' \\ \n \r \t and \xNN within the texts of a literal.
WITH split AS (
    SELECT *,
           regexp_extract_all(additional_info, $$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|-?\d+$$)
               AS tokens,
           regexp_replace(additional_info, $$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"$$, '""', 'g')
               AS skeleton
    FROM run_log
),
encoded AS (
    SELECT *, [
        CASE WHEN token[1] NOT IN ('''', '"') THEN token
             ELSE CAST(to_json(CAST('"' || coalesce(array_to_string([
                 replace(replace(replace(replace(
                     piece, '\''', ''''), '\"', '"'), '"', '\"'), '\x', '\u00')
                 FOR piece IN string_split(token[2:-2], '\\')], '\\'), '') || '"'
                 AS JSON) ->> '$') AS VARCHAR) END
        FOR token IN tokens] AS items
    FROM split
),
converted AS (
    SELECT *, CASE
        WHEN regexp_full_match(
            regexp_replace(skeleton, '("|\d)\s*\}', '\1,}'),
            '\s*\{\s*(""\s*:\s*(""|-?(0|[1-9]\d*))\s*,\s*)*\}\s*')
        THEN '{' || coalesce(array_to_string(
            [items[i] || ': ' || items[i + 1] FOR i IN range(1, len(items), 2)], ', '), '') || '}'
        END AS info_json
    FROM encoded
)
SELECT run_id, pipeline_name, environment, cluster_id, start_time, end_time,
       CASE status WHEN 'FAILURE' THEN 'FAILED' ELSE status END AS status, error_message,
       CASE WHEN json_type(info_json, '$.table') = 'VARCHAR' THEN info_json ->> '$.table' END
           AS table_name,
       TRY_CAST(CAST(info_json -> '$.records_after' AS VARCHAR) AS BIGINT) AS records_processed,
       info_json
FROM converted
