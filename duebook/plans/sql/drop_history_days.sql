SELECT * FROM daily_task_snapshot WHERE snapshot_date NOT IN (DATE '2026-07-01', DATE '2026-06-06')
