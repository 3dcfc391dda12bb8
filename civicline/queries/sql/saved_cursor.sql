SELECT coalesce(max(cursor_value), '2025-01-01')
FROM load_log
WHERE status = 'completed' AND load_mode != 'backfill'
