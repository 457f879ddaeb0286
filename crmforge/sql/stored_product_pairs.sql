-- Distinct (run, product, deal) listed for products stored by then (DuckDB dialect).
WITH records AS (
    {complete_records}
), first_runs AS (
    SELECT id AS product_id, min(run_at) AS first_run
    FROM records
    WHERE resource = 'products' AND id IS NOT NULL
    GROUP BY id
)
SELECT DISTINCT r.run_at, r.scope_id AS product_id, r.id AS deal_id
FROM records r
JOIN first_runs f ON r.scope_id = f.product_id AND r.run_at >= f.first_run
WHERE r.resource = 'product_deals' AND r.id IS NOT NULL
