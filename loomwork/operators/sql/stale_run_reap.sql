SELECT id, op, env,
       CASE WHEN stuck THEN 'failed' ELSE status END AS status, started_at,
       CASE WHEN stuck THEN coalesce(finished_at, TIMESTAMPTZ '2026-09-30 00:00:00+00') ELSE finished_at END AS finished_at,
       CASE WHEN stuck AND (error IS NULL OR trim(error, ' ') = '') THEN 'reaped: exceeded 55m cap' ELSE error END AS error
FROM (SELECT *, status = 'running' AND started_at IS NOT NULL
                AND started_at < TIMESTAMPTZ '2026-09-30 00:00:00+00' - INTERVAL 55 MINUTE AS stuck
      FROM sync_run WHERE requested_at >= TIMESTAMPTZ '2026-09-30 00:00:00+00' - INTERVAL 30 DAY) s
