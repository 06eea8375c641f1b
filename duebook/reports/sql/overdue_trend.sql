SELECT snapshot_date, sum(overdue_count)::BIGINT AS total_overdue,
    row_number() OVER (ORDER BY snapshot_date) AS position
FROM daily_task_snapshot
GROUP BY snapshot_date
