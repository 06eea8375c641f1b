SELECT snapshot_date, sum(task_count)::BIGINT AS total_tasks, sum(overdue_count)::BIGINT AS total_overdue,
    false AS newly_loaded
FROM daily_task_snapshot
GROUP BY snapshot_date
UNION ALL
SELECT snapshot_date, sum(task_count)::BIGINT, sum(overdue_count)::BIGINT, true
FROM snapshot_groups
WHERE origin = 'landing' AND accepted AND snapshot_date NOT IN (SELECT snapshot_date FROM daily_task_snapshot)
GROUP BY snapshot_date
