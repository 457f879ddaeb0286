-- Distinct (product, deal) pairs from the export's deal_products lists (DuckDB dialect).
WITH deals AS (
    {export_deals}
), lines AS (
    SELECT id, unnest(json_extract(record, '$.deal_products[*]')) AS line
    FROM deals
    WHERE json_type(json_extract(record, '$.deal_products')) = 'ARRAY'
)
SELECT DISTINCT json_extract_string(line, '$.product_id') AS product_id, id AS deal_id
FROM lines
WHERE json_type(line) = 'OBJECT' AND json_extract_string(line, '$.product_id') IS NOT NULL
