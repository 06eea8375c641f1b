WITH edits AS (
    SELECT *
    FROM changed
    WHERE changed_at::DATE = DATE '2026-07-08'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), tasks AS (
    SELECT * FROM sighted WHERE run_date = DATE '2026-07-08' AND id NOT IN (SELECT id FROM edits)
    UNION ALL
    SELECT * FROM edits WHERE op <> 'delete'
)
SELECT DATE '2026-07-09' AS snapshot_date, counted_project_id AS project_id, counted_project_name AS project_name,
    owner_id, owner_email, status, count(*) AS task_count,
    count(*) FILTER (due_date < DATE '2026-07-09' AND status <> 'done') AS overdue_count
FROM tasks
GROUP BY counted_project_id, counted_project_name, owner_id, owner_email, status
