-- The contacts dimension with empty job titles as NULL (DuckDB dialect).
WITH latest AS (
    {latest_records}
)
SELECT id, json_extract_string(item, '$.name') AS name,
       nullif(json_extract_string(item, '$.job_title'), '') AS job_title
FROM latest
WHERE resource = 'contacts'
