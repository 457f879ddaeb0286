-- Records of pages 1..last_page of complete chains, one copy of each page (DuckDB dialect).
WITH chains AS (
    {chain_status}
), used AS (
    SELECT DISTINCT ON (p.run_at, p.resource, p.scope_id, p.page_no)
           p.run_at, p.resource, p.scope_id, p.page_no, p.body
    FROM api_pages p
    JOIN chains c
      ON p.run_at = c.run_at AND p.resource = c.resource AND p.scope_id IS NOT DISTINCT FROM c.scope_id
    WHERE c.status = 'complete' AND p.page_no <= c.last_page
), arrays AS (
    SELECT run_at, resource, scope_id, page_no,
           CASE WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON
                ELSE json_extract(body, '$.data') END AS arr
    FROM used
), positions AS (
    SELECT run_at, resource, scope_id, page_no, arr,
           unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS position
    FROM arrays
    WHERE json_type(arr) = 'ARRAY'
)
SELECT run_at, resource, scope_id, page_no, CAST(position AS INTEGER) AS position,
       json_extract(arr, '$[' || position || ']') AS item,
       json_extract_string(arr, '$[' || position || '].id') AS id
FROM positions
