SELECT *, overdue_count / nullif(open_count, 0) AS overdue_rate, lag(snapshot_date) OVER project AS previous_date,
    overdue_count - lag(overdue_count) OVER project AS overdue_change
FROM (
    SELECT project_id, snapshot_date, max(project_name) AS project_name, sum(task_count)::BIGINT AS task_count,
        coalesce(sum(task_count) FILTER (status <> 'done'), 0)::BIGINT AS open_count,
        sum(overdue_count)::BIGINT AS overdue_count
    FROM daily_task_snapshot
    GROUP BY project_id, snapshot_date
)
WINDOW project AS (PARTITION BY project_id ORDER BY snapshot_date)
