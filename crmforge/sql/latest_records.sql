-- Last arrival of every (resource, id) among records of complete chains (DuckDB dialect).
WITH records AS (
    {complete_records}
)
SELECT resource, id, item, run_at
FROM (
    SELECT resource, id, item, run_at,
           row_number() OVER (PARTITION BY resource, id
                              ORDER BY run_at DESC, page_no DESC, position DESC) AS nth
    FROM records
    WHERE id IS NOT NULL
      AND resource IN ('users', 'products', 'sources', 'campaigns', 'organizations', 'contacts',
                       'pipelines')
) WHERE nth = 1
