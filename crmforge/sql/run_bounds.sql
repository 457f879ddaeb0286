-- Won-deal cutoff and incremental bound of each run as whole-second UTC text (DuckDB dialect).
WITH runs AS (
    SELECT DISTINCT run_at FROM api_pages
), cursor AS (
    SELECT r.run_at, max(l.last_synced_at) AS last_ok
    FROM runs r
    LEFT JOIN sync_log l
      ON l.source = 'worker' AND l.status = 'ok' AND l.last_synced_at <= r.run_at
    GROUP BY r.run_at
)
SELECT run_at,
       strftime(date_trunc('second', timezone('UTC', run_at) - INTERVAL 366 DAY), '%Y-%m-%dT%H:%M:%SZ') AS cutoff,
       strftime(date_trunc('second', timezone('UTC', last_ok) - INTERVAL 1 HOUR), '%Y-%m-%dT%H:%M:%SZ') AS since
FROM cursor
