-- The incremental cursor: latest successful run time per log source (DuckDB dialect).
SELECT source, max(CASE WHEN status = 'ok' THEN last_synced_at END) AS last_ok
FROM sync_log
GROUP BY source
