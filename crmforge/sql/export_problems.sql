-- Deal export lines that are not usable deals, with the reason (DuckDB dialect).
WITH lines AS (
    SELECT file_name, line_no, record,
           CASE WHEN regexp_full_match(record, '\s*') THEN 'empty'
                WHEN NOT json_valid(record) OR json_type(record::JSON) <> 'OBJECT' THEN 'unparseable'
                WHEN json_extract(record, '$.id') IS NULL
                     OR json_type(json_extract(record, '$.id')) = 'NULL' THEN 'no_id'
           END AS problem
    FROM deal_export
), usable AS (
    SELECT file_name, line_no, json_extract_string(record, '$.id') AS id,
           row_number() OVER (PARTITION BY json_extract_string(record, '$.id')
                              ORDER BY file_name, line_no) AS nth
    FROM lines
    WHERE problem IS NULL
)
SELECT file_name, line_no, problem AS reason, CAST(NULL AS VARCHAR) AS id
FROM lines WHERE problem IS NOT NULL
UNION ALL
SELECT file_name, line_no, 'repeat' AS reason, id
FROM usable WHERE nth > 1
