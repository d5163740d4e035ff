-- uses: landed_fields
-- Every data line as a map from lower-cased column name to text, null if empty or missing.
SELECT line.file_path, line.file_name,
       map_from_entries([
           (name, nullif(line.fields[list_position(names, name)], ''))
           FOR name IN list_distinct(names)]) AS record
FROM landed_fields AS line
JOIN (SELECT file_path, [lower(name) FOR name IN fields] AS names
      FROM landed_fields WHERE is_header) USING (file_path)
WHERE NOT line.is_header
