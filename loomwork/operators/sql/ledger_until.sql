SELECT * FROM sync_run WHERE requested_at <= TIMESTAMPTZ '2026-09-30 00:00:00+00'
