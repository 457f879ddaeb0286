-- First usable line of every deal in the export (DuckDB dialect); shared by the feed queries.
SELECT id, record, exported_at
FROM (
    SELECT json_extract_string(record, '$.id') AS id, record, exported_at,
           row_number() OVER (PARTITION BY json_extract_string(record, '$.id')
                              ORDER BY file_name, line_no) AS nth
    FROM deal_export
    WHERE NOT regexp_full_match(record, '\s*')
      AND json_valid(record) AND json_type(record::JSON) = 'OBJECT'
      AND json_extract(record, '$.id') IS NOT NULL
      AND json_type(json_extract(record, '$.id')) <> 'NULL'
) WHERE nth = 1
