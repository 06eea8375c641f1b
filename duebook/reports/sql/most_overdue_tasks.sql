WITH tasks AS (
    SELECT coalesce(project_name, '(no project)') AS label, id, title, owner_id, due_date
    FROM raw_tasks
    WHERE status <> 'done' AND due_date < DATE '2026-06-30'
    QUALIFY row_number() OVER (PARTITION BY label, id ORDER BY updated_at DESC, due_date, owner_id, title) = 1
)
SELECT label AS project_name, (row_number() OVER (PARTITION BY label ORDER BY due_date, id))::INTEGER AS place,
    id, title, owner_id, due_date, (DATE '2026-06-30' - due_date)::INTEGER AS days_overdue
FROM tasks
QUALIFY place <= 10
