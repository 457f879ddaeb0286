-- Status of every request chain of landed pages, written independently of the
-- DataFrame code in crmforge/sources/pages.py (DuckDB dialect).
WITH typed AS (
    SELECT run_at, resource, scope_id, page_no, body, error,
           CASE WHEN body IS NULL THEN 'missing'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body::JSON) = 'OBJECT' THEN 'object'
                WHEN json_type(body::JSON) = 'ARRAY' THEN 'array'
                ELSE 'malformed' END AS kind
    FROM api_pages
), flagged AS (
    SELECT *,
           (error IS NOT NULL OR body IS NULL) AS has_error,
           CASE WHEN kind IN ('object', 'array') THEN json_extract(body, '$.links.next') END AS nxt,
           CASE WHEN kind = 'array' THEN json_array_length(body)
                WHEN kind = 'object' AND json_type(json_extract(body, '$.data')) = 'ARRAY'
                     THEN json_array_length(json_extract(body, '$.data'))
                ELSE 0 END AS n_items
    FROM typed
), paged AS (
    SELECT *,
           kind = 'array' OR (kind = 'object' AND (
               nxt IS NULL
               OR nxt::VARCHAR IN ('null', 'false', '""', '[]', '{}')
               OR (json_type(nxt) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(nxt::VARCHAR AS DOUBLE) = 0)
           )) AS is_last
    FROM flagged
), pages AS (
    SELECT run_at, resource, scope_id, page_no,
           count(*) AS n_copies,
           count(DISTINCT md5(coalesce(body, '')) || md5(coalesce(error, ''))
                 || (body IS NULL)::VARCHAR || (error IS NULL)::VARCHAR) AS n_versions,
           bool_or(is_last) AS any_last,
           bool_or(has_error) AS any_error,
           bool_or(kind = 'malformed') AS any_malformed,
           max(n_items) AS n_items
    FROM paged
    GROUP BY run_at, resource, scope_id, page_no
), last_pages AS (
    SELECT run_at, resource, scope_id, min(CASE WHEN any_last THEN page_no END) AS last_page
    FROM pages
    GROUP BY run_at, resource, scope_id
), chains AS (
    SELECT p.run_at, p.resource, p.scope_id, any_value(l.last_page) AS last_page,
           bool_or(p.any_error) AS err, bool_or(p.any_malformed) AS bad,
           bool_or(p.n_versions > 1) AS conflict,
           count(DISTINCT CASE WHEN p.page_no >= 1 THEN p.page_no END) AS n_pages,
           sum(p.n_items) AS n_items
    FROM pages p
    JOIN last_pages l
      ON p.run_at = l.run_at AND p.resource = l.resource AND p.scope_id IS NOT DISTINCT FROM l.scope_id
    WHERE l.last_page IS NULL OR p.page_no <= l.last_page
    GROUP BY p.run_at, p.resource, p.scope_id
), statuses AS (
    SELECT run_at, resource, scope_id, last_page, n_items,
           CASE WHEN err THEN 'error'
                WHEN bad THEN 'malformed'
                WHEN conflict THEN 'conflict'
                WHEN n_pages < last_page THEN 'gap'
                WHEN last_page IS NULL THEN 'no_last_page'
                ELSE 'complete' END AS status
    FROM chains
)
SELECT run_at, resource, scope_id, CAST(last_page AS INTEGER) AS last_page, status,
       CAST(CASE WHEN status = 'complete' THEN n_items END AS BIGINT) AS n_records
FROM statuses
