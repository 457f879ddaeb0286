-- Records received and chains failed per run and resource, zero for absent
-- resources (DuckDB dialect; chain status as in chain_status.sql).
WITH chains AS (
    {chain_status}
), runs AS (
    SELECT DISTINCT run_at FROM api_pages
), grid AS (
    SELECT run_at, resource
    FROM runs, (VALUES ('users'), ('products'), ('sources'), ('campaigns'), ('organizations'),
                       ('contacts'), ('pipelines'), ('stages'), ('deals_won'), ('deals_ongoing'),
                       ('product_deals')) AS r(resource)
)
SELECT g.run_at, g.resource,
       CAST(coalesce(sum(CASE WHEN c.status = 'complete' THEN c.n_records END), 0) AS BIGINT) AS n_records,
       CAST(coalesce(sum(CASE WHEN c.status <> 'complete' THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_failed
FROM grid g
LEFT JOIN chains c ON c.run_at = g.run_at AND c.resource = g.resource
GROUP BY g.run_at, g.resource
