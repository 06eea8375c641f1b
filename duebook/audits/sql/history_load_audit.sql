WITH days AS (
    SELECT snapshot_date, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeated_rows,
        count(*) - count(DISTINCT (project_id, project_name, owner_id, owner_email, status)) AS conflicting_rows,
        count(*) FILTER (
            overdue_count < 0 OR overdue_count > task_count OR (status = 'done' AND overdue_count > 0)
        ) AS impossible_rows,
        sum(task_count)::BIGINT AS total_tasks
    FROM (SELECT *, count(*) AS copies FROM daily_task_snapshot GROUP BY ALL)
    GROUP BY snapshot_date
)
SELECT *, abs(total_tasks - usual_tasks) > 0.1::DOUBLE * usual_tasks AS off_level
FROM (
    SELECT today.*, median(near.total_tasks::DOUBLE) AS usual_tasks
    FROM days AS today JOIN days AS near ON abs(near.snapshot_date - today.snapshot_date) <= 3
    GROUP BY ALL
)
