-- The users dimension: the first non-null of active and is_active read as a
-- boolean spelling, else true (DuckDB dialect).
WITH latest AS (
    {latest_records}
), flags AS (
    SELECT id, json_extract_string(item, '$.name') AS name,
           lower(trim(json_extract_string(item, '$.active'), E' \t\n\r')) AS a,
           lower(trim(json_extract_string(item, '$.is_active'), E' \t\n\r')) AS b
    FROM latest
    WHERE resource = 'users'
)
SELECT id, name,
       coalesce(
           CASE WHEN a IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN true
                WHEN a IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0') THEN false END,
           CASE WHEN a IS NULL AND b IN ('t', 'tr', 'tru', 'true', 'y', 'ye', 'yes', 'on', '1') THEN true
                WHEN a IS NULL AND b IN ('f', 'fa', 'fal', 'fals', 'false', 'n', 'no', 'of', 'off', '0') THEN false END,
           true) AS is_active
FROM flags
