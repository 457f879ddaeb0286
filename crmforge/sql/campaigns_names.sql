-- The campaigns dimension: id and name of the last received record (DuckDB dialect).
WITH latest AS (
    {latest_records}
)
SELECT id, json_extract_string(item, '$.name') AS name
FROM latest
WHERE resource = 'campaigns'
