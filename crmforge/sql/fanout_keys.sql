-- Product fan-out and stage records with both a parent and an id (DuckDB dialect).
WITH records AS (
    {complete_records}
)
SELECT run_at, resource, scope_id, page_no, position, id
FROM records
WHERE resource IN ('product_deals', 'stages') AND scope_id IS NOT NULL AND id IS NOT NULL
