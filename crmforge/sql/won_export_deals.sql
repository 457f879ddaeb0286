-- Won export deals closed within 366 days of the latest export time (DuckDB dialect).
WITH deals AS (
    {export_deals}
), bound AS (
    SELECT date_trunc('second', timezone('UTC', max(exported_at)) - INTERVAL 366 DAY) AS cutoff
    FROM deal_export
), typed AS (
    SELECT id, json_extract_string(record, '$.status') AS status,
           json_extract_string(record, '$.closed_at') AS closed_text,
           json_extract_string(record, '$.updated_at') AS updated_text
    FROM deals
), timed AS (
    SELECT id, status,
           CASE WHEN regexp_full_match(closed_text,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN timezone('UTC', TRY_CAST(closed_text AS TIMESTAMPTZ)) END AS closed_at,
           CASE WHEN regexp_full_match(updated_text,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN timezone('UTC', TRY_CAST(updated_text AS TIMESTAMPTZ)) END AS updated_at
    FROM typed
)
SELECT id, closed_at, updated_at
FROM timed, bound
WHERE status = 'won' AND closed_at >= bound.cutoff
