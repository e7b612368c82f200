-- Dry-run retention counts at 2026-09-30T00:00Z: finished runs older than 30
-- days; content events older than 400 days whose key's latest event is also
-- older (the latest is always kept); inactive slots untouched for 90 days.
WITH ev AS (
  SELECT e.*, arg_max(id, (received_at, id)) OVER k AS latest_id, max(received_at) OVER k AS latest_at
  FROM content_event e
  WINDOW k AS (PARTITION BY blog_id, upper(trim(sku_parent, ' '))))
SELECT 'sync_run' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE status IN ('success', 'failed', 'canceled')
                        AND requested_at < TIMESTAMPTZ '2026-08-31 00:00:00+00') AS pruned,
       count(*) - count(*) FILTER (WHERE status IN ('success', 'failed', 'canceled')
                        AND requested_at < TIMESTAMPTZ '2026-08-31 00:00:00+00') AS kept,
       true AS dry_run
FROM sync_run
UNION ALL
SELECT 'content_event', count(*),
       count(*) FILTER (WHERE id <> latest_id AND received_at < TIMESTAMPTZ '2025-08-26 00:00:00+00'
                        AND latest_at < TIMESTAMPTZ '2025-08-26 00:00:00+00'),
       count(*) - count(*) FILTER (WHERE id <> latest_id AND received_at < TIMESTAMPTZ '2025-08-26 00:00:00+00'
                        AND latest_at < TIMESTAMPTZ '2025-08-26 00:00:00+00'),
       true
FROM ev
UNION ALL
SELECT 'logo_assignment', count(*),
       count(*) FILTER (WHERE NOT active AND updated_at < TIMESTAMPTZ '2026-07-02 00:00:00+00'),
       count(*) - count(*) FILTER (WHERE NOT active AND updated_at < TIMESTAMPTZ '2026-07-02 00:00:00+00'),
       true
FROM logo_assignment
