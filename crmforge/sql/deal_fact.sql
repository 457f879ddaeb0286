-- The 13-column deal fact over the last received deal records (DuckDB dialect).
WITH records AS (
    {complete_records}
), raw_deals AS (
    SELECT id, item FROM (
        SELECT id, item,
               row_number() OVER (PARTITION BY id ORDER BY run_at DESC,
                                  CASE WHEN resource = 'deals_won' THEN 0 ELSE 1 END DESC,
                                  page_no DESC, position DESC) AS nth
        FROM records
        WHERE resource IN ('deals_won', 'deals_ongoing') AND id IS NOT NULL
    ) WHERE nth = 1
), latest AS (
    SELECT resource, id, item FROM (
        SELECT resource, id, item,
               row_number() OVER (PARTITION BY resource, id
                                  ORDER BY run_at DESC, page_no DESC, position DESC) AS nth
        FROM records
        WHERE id IS NOT NULL AND resource IN ('users', 'sources', 'campaigns', 'organizations', 'pipelines')
    ) WHERE nth = 1
), parents AS (
    SELECT run_at, id AS pipeline_id, max(page_no * 1000000 + position) AS parent_order
    FROM records WHERE resource = 'pipelines' AND id IS NOT NULL
    GROUP BY run_at, id
), stage_chains AS (
    SELECT run_at, scope_id
    FROM records WHERE resource = 'stages'
    GROUP BY run_at, scope_id
    HAVING count(*) = count(id)
), stages AS (
    SELECT id, pipeline_id FROM (
        SELECT r.id, r.scope_id AS pipeline_id,
               row_number() OVER (PARTITION BY r.id ORDER BY r.run_at DESC, p.parent_order DESC,
                                  r.page_no DESC, r.position DESC) AS nth
        FROM records r
        JOIN stage_chains c ON r.run_at = c.run_at AND r.scope_id = c.scope_id
        JOIN parents p ON r.run_at = p.run_at AND r.scope_id = p.pipeline_id
        WHERE r.resource = 'stages'
    ) WHERE nth = 1
), known_stages AS (
    SELECT s.id, s.pipeline_id FROM stages s
    WHERE s.pipeline_id IN (SELECT id FROM latest WHERE resource = 'pipelines')
), fields AS (
    SELECT id,
           json_extract_string(item, '$.name') AS name,
           json_extract_string(item, '$.status') AS status,
           coalesce(json_extract_string(item, '$.pipeline_id'),
                    json_extract_string(item, '$.deal_pipeline.id')) AS pipeline_id,
           coalesce(json_extract_string(item, '$.stage_id'),
                    json_extract_string(item, '$.deal_stage.id')) AS stage_id,
           coalesce(json_extract_string(item, '$.owner_id'), json_extract_string(item, '$.user_id'),
                    json_extract_string(item, '$.user.id'),
                    json_extract_string(item, '$.owner.id')) AS owner_any,
           json_extract_string(item, '$.created_at') AS created_text,
           json_extract_string(item, '$.updated_at') AS updated_text,
           nullif(coalesce(json_extract_string(item, '$.closed_at'),
                           json_extract_string(item, '$.win_time')), '') AS won_text,
           nullif(coalesce(json_extract_string(item, '$.total_price'),
                           json_extract_string(item, '$.amount')), '') AS amount_text,
           json_extract_string(item, '$.source_id') AS source_id,
           json_extract_string(item, '$.campaign_id') AS campaign_id,
           json_extract_string(item, '$.organization_id') AS organization_id
    FROM raw_deals
), admitted AS (
    SELECT f.* FROM fields f
    JOIN known_stages s ON s.id = f.stage_id AND s.pipeline_id = f.pipeline_id
    WHERE f.pipeline_id IS NOT NULL AND f.stage_id IS NOT NULL
      AND coalesce(f.created_text, '') <> '' AND coalesce(f.updated_text, '') <> ''
)
SELECT a.id, a.name, a.status, a.pipeline_id, a.stage_id,
       CASE WHEN a.owner_any IN (SELECT id FROM latest WHERE resource = 'users') THEN a.owner_any END AS owner_id,
       timezone('UTC', TRY_CAST(a.won_text AS TIMESTAMPTZ)) AS won_at,
       timezone('UTC', TRY_CAST(a.created_text AS TIMESTAMPTZ)) AS created_at,
       timezone('UTC', TRY_CAST(a.updated_text AS TIMESTAMPTZ)) AS updated_at,
       CAST(trim(a.amount_text) AS DECIMAL(38, 6)) AS amount,
       CASE WHEN a.source_id IN (SELECT id FROM latest WHERE resource = 'sources') THEN a.source_id END AS source_id,
       CASE WHEN a.campaign_id IN (SELECT id FROM latest WHERE resource = 'campaigns') THEN a.campaign_id END AS campaign_id,
       CASE WHEN a.organization_id IN (SELECT id FROM latest WHERE resource = 'organizations')
            THEN a.organization_id END AS organization_id
FROM admitted a
