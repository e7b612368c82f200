-- Reservations that were still open past their expiry.
SELECT reservation_id, user_id, CASE WHEN started_at IS NULL THEN 'released' ELSE 'retained' END AS outcome,
       CASE WHEN started_at IS NULL THEN 0 ELSE reserved_tokens END AS charged_tokens
FROM (SELECT unnest(quota_reservation) FROM admin_record WHERE quota_reservation IS NOT NULL) r
WHERE status = 'reserved' AND expires_at < TIMESTAMPTZ '2026-09-30 00:00:00+00'
