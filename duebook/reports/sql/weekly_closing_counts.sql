WITH weekly AS (
    SELECT *, date_trunc('week', snapshot_date)::DATE AS week_start FROM daily_task_snapshot
), totals AS (
    SELECT week_start, project_id, snapshot_date,
        coalesce(sum(task_count), 0)::BIGINT AS tasks, coalesce(sum(overdue_count), 0)::BIGINT AS overdue
    FROM (SELECT DISTINCT week_start, project_id FROM weekly)
    JOIN (SELECT DISTINCT week_start, snapshot_date FROM weekly) USING (week_start)
    LEFT JOIN weekly USING (week_start, project_id, snapshot_date)
    GROUP BY week_start, project_id, snapshot_date
)
SELECT week_start, project_id, count(*)::INTEGER AS days_loaded, max(snapshot_date) AS closing_date,
    arg_max(tasks, snapshot_date) AS closing_tasks, arg_max(overdue, snapshot_date) AS closing_overdue,
    avg(overdue) AS average_overdue, max(overdue) AS peak_overdue,
    first(snapshot_date ORDER BY overdue DESC, snapshot_date) AS peak_date
FROM totals
GROUP BY week_start, project_id
