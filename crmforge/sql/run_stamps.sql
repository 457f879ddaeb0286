-- The run stamp of raw rows per run and resource, with distinct ids (DuckDB dialect).
WITH records AS (
    {complete_records}
)
SELECT run_at, resource, run_at AS synced_at, CAST(count(DISTINCT id) AS BIGINT) AS n_ids
FROM records
WHERE id IS NOT NULL
GROUP BY run_at, resource
