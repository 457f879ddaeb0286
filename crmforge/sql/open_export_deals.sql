-- All open deals of the export with their update time (DuckDB dialect).
WITH deals AS (
    {export_deals}
), typed AS (
    SELECT id, json_extract_string(record, '$.status') AS status,
           json_extract_string(record, '$.updated_at') AS updated_text
    FROM deals
)
SELECT id,
       CASE WHEN regexp_full_match(updated_text,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN timezone('UTC', TRY_CAST(updated_text AS TIMESTAMPTZ)) END AS updated_at
FROM typed
WHERE status = 'ongoing'
