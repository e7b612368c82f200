-- Greatest version each environment's storefront has caught up to.
WITH r AS (SELECT env, id, finished_at, refresh_version FROM sync_run
           WHERE status = 'success' AND lower(op) IN ('full-sync', 'delta-sync')
             AND refresh_version IS NOT NULL AND finished_at IS NOT NULL)
SELECT a.env, max(a.refresh_version) AS progress,
       (SELECT min(b.finished_at) FROM r b WHERE b.env = a.env
          AND b.refresh_version = (SELECT max(c.refresh_version) FROM r c WHERE c.env = a.env)) AS reached_at,
       count(*) FILTER (EXISTS (SELECT 1 FROM r b WHERE b.env = a.env AND b.refresh_version > a.refresh_version
                                AND (b.finished_at, b.id) < (a.finished_at, a.id))) AS fallbacks,
       greatest(0, coalesce((SELECT max(refresh_version) FROM sync_run WHERE status = 'success' AND lower(op) = 'pull'), 0)
                   - max(a.refresh_version)) AS behind
FROM r a GROUP BY a.env
