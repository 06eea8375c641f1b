WITH lives AS (
    SELECT project_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day
    FROM daily_task_snapshot
    GROUP BY project_id
), cells AS (
    SELECT project_id, snapshot_date, status, coalesce(sum(task_count), 0)::BIGINT AS task_count
    FROM lives
    JOIN (SELECT DISTINCT snapshot_date FROM daily_task_snapshot) ON snapshot_date BETWEEN first_day AND last_day
    JOIN (SELECT DISTINCT project_id, status FROM daily_task_snapshot) USING (project_id)
    LEFT JOIN daily_task_snapshot USING (project_id, snapshot_date, status)
    GROUP BY project_id, snapshot_date, status
)
SELECT *, (sum(task_count) OVER (PARTITION BY project_id, snapshot_date ORDER BY status))::BIGINT AS stacked_count
FROM cells
