WITH counted AS (
    SELECT *, CAST(1 + length(regexp_replace(line_text, '"[^"]*"?|[^,"]', '', 'g')) AS INT)
                  AS found_fields
    FROM landing_lines
    WHERE ends_with(file_path, '.csv')
),
compared AS (
    SELECT *, arg_min(found_fields, line_no) OVER (PARTITION BY file_path) AS expected_fields
    FROM counted
)
SELECT file_path, line_no, line_text, expected_fields, found_fields,
       CASE WHEN found_fields < expected_fields THEN 'too_few' ELSE 'too_many' END AS problem
FROM compared
WHERE found_fields <> expected_fields AND trim(line_text, ' ') <> ''
