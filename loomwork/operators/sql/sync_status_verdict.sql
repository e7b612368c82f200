WITH envs AS (SELECT unnest(['dev', 'prod']) AS env),
r AS (SELECT * FROM ({{ledger_until}}) x),
synced AS (SELECT env, max(refresh_version) AS synced_version FROM r
           WHERE status = 'success' AND lower(trim(op, ' ')) IN ('full-sync', 'delta-sync') GROUP BY env),
stuck AS (SELECT env, count(*) AS n FROM r WHERE status = 'running'
          AND started_at < TIMESTAMPTZ '2026-09-30 00:00:00+00' - INTERVAL 55 MINUTE GROUP BY env),
p AS (SELECT * FROM ({{latest_pull}}) y)
SELECT e.env, (SELECT pull_version FROM p) AS pull_version, s.synced_version,
       CASE WHEN NOT EXISTS (SELECT 1 FROM p) THEN 'NO PULL'
            WHEN coalesce(k.n, 0) > 0 THEN 'STUCK'
            WHEN (SELECT pull_finished_at FROM p) < TIMESTAMPTZ '2026-09-30 00:00:00+00' - INTERVAL 2 HOUR THEN 'PULL STALE'
            WHEN s.synced_version IS NULL OR (SELECT pull_version FROM p) > s.synced_version THEN 'LAGGING'
            ELSE 'IN SYNC' END AS verdict
FROM envs e LEFT JOIN synced s ON s.env = e.env LEFT JOIN stuck k ON k.env = e.env
