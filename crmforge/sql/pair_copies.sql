-- Deal-product pairs listed in each run with their number of copies (DuckDB dialect).
WITH records AS (
    {complete_records}
)
SELECT run_at, scope_id AS product_id, id AS deal_id, CAST(count(*) AS BIGINT) AS n_copies
FROM records
WHERE resource = 'product_deals' AND id IS NOT NULL
GROUP BY run_at, scope_id, id
