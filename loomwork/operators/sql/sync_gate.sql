WITH envs AS (SELECT unnest(['dev', 'prod']) AS env),
full_sync AS (
  SELECT env, refresh_version AS last_full FROM (
    SELECT env, refresh_version, row_number() OVER (PARTITION BY env ORDER BY finished_at DESC, id DESC) AS rn
    FROM ({{ledger_until}}) r
    WHERE lower(trim(op, ' ')) = 'full-sync' AND status = 'success' AND finished_at IS NOT NULL) x WHERE rn = 1
), has_full AS (SELECT DISTINCT env FROM full_sync)
SELECT e.env, p.pull_version, f.last_full,
       CASE WHEN p.pull_version IS NULL THEN false
            WHEN h.env IS NULL THEN true
            WHEN f.last_full IS NULL THEN false
            ELSE p.pull_version > f.last_full END AS run
FROM envs e LEFT JOIN full_sync f ON f.env = e.env LEFT JOIN has_full h ON h.env = e.env
LEFT JOIN ({{latest_pull}}) p ON true
