WITH starts AS (
    SELECT id, status, due_date, owner_id, project_id, run_date AS valid_from,
        max(run_date) OVER (PARTITION BY id) AS last_seen
    FROM sighted
    WINDOW task AS (PARTITION BY id ORDER BY run_date)
    QUALIFY row_number() OVER task = 1
        OR status IS DISTINCT FROM lag(status) OVER task
        OR due_date IS DISTINCT FROM lag(due_date) OVER task
        OR owner_id IS DISTINCT FROM lag(owner_id) OVER task
        OR project_id IS DISTINCT FROM lag(project_id) OVER task
), versions AS (
    SELECT id, (row_number() OVER task)::INTEGER AS version_no, status, due_date, owner_id, project_id, valid_from,
        coalesce(
            lead(valid_from) OVER task, (SELECT min(run_date) FROM task_landings WHERE run_date > last_seen)
        ) AS valid_to
    FROM starts
    WINDOW task AS (PARTITION BY id ORDER BY valid_from)
)
SELECT *, valid_to IS NULL AS is_current FROM versions
