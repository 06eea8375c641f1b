SELECT project_id, owner_id, status, coalesce(a.tasks, 0) AS current_tasks, coalesce(b.tasks, 0) AS snapshot_tasks,
    coalesce(a.overdue, 0) AS current_overdue, coalesce(b.overdue, 0) AS snapshot_overdue
FROM (
    SELECT coalesce(project_id, 0) AS project_id, owner_id, status, count(*) AS tasks,
        count(*) FILTER (status <> 'done' AND due_date < DATE '2026-06-30') AS overdue
    FROM raw_tasks
    GROUP BY 1, 2, 3
) AS a
FULL JOIN (
    SELECT project_id, owner_id, status, sum(task_count)::BIGINT AS tasks, sum(overdue_count)::BIGINT AS overdue
    FROM daily_task_snapshot
    WHERE snapshot_date = DATE '2026-06-30'
    GROUP BY 1, 2, 3
) AS b USING (project_id, owner_id, status)
WHERE current_tasks <> snapshot_tasks OR current_overdue <> snapshot_overdue
