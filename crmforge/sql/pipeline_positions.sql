-- The pipelines dimension: position is the integer order, else 0 (DuckDB dialect).
WITH latest AS (
    {latest_records}
)
SELECT id, json_extract_string(item, '$.name') AS name,
       coalesce(TRY_CAST(trim(json_extract_string(item, '$.order')) AS INTEGER), 0) AS position
FROM latest
WHERE resource = 'pipelines'
