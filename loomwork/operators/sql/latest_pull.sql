-- The latest successful pull (greatest finished_at, ties by id).
SELECT refresh_version AS pull_version, finished_at AS pull_finished_at FROM ({{ledger_until}}) r
WHERE lower(trim(op, ' ')) = 'pull' AND status = 'success' AND finished_at IS NOT NULL
ORDER BY finished_at DESC, id DESC LIMIT 1
