WITH r AS (SELECT * FROM ({{ledger_until}}) x)
SELECT 'runs_ok_24h' AS metric, count(*) FILTER (WHERE status = 'success' AND requested_at > TIMESTAMPTZ '2026-09-29 00:00:00+00') AS value FROM r
UNION ALL SELECT 'runs_failed_24h', count(*) FILTER (WHERE status = 'failed' AND requested_at > TIMESTAMPTZ '2026-09-29 00:00:00+00') FROM r
UNION ALL SELECT 'runs_running', count(*) FILTER (WHERE status = 'running') FROM r
UNION ALL SELECT 'runs_requested', count(*) FILTER (WHERE status = 'requested') FROM r
UNION ALL SELECT 'latest_pull_version', coalesce((SELECT pull_version FROM ({{latest_pull}}) p), 0)
UNION ALL SELECT 'ledger_rows', count(*) FROM r
