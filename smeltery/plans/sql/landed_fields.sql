-- Every non-blank line of the landed files, split into unquoted fields.
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, line_no, line_text,
       line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS fields
FROM landing_lines
WHERE trim(line_text, ' ') <> ''
