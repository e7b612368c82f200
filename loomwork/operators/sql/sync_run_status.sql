SELECT lower(trim(op, ' ')) AS op, env,
       arg_max(id, (requested_at, id)) AS latest_id,
       arg_max(status, (requested_at, id)) AS latest_status,
       max(finished_at) FILTER (WHERE status = 'success') AS last_success_at,
       arg_max(refresh_version, (finished_at, id)) FILTER (WHERE status = 'success' AND finished_at IS NOT NULL) AS last_success_version,
       count(*) FILTER (WHERE status = 'failed' AND requested_at > TIMESTAMPTZ '2026-09-29 00:00:00+00'
                        AND requested_at <= TIMESTAMPTZ '2026-09-30 00:00:00+00') AS failures_24h,
       count(*) FILTER (WHERE status = 'running') AS running
FROM sync_run GROUP BY lower(trim(op, ' ')), env
