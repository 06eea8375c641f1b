WITH days AS (
    SELECT run_date AS day, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT run_date FROM task_landings)
    QUALIFY previous_date IS NOT NULL
), compared AS (
    SELECT day, id, previous_date,
        CASE WHEN a.run_date IS NULL THEN 'added' WHEN b.run_date IS NULL THEN 'removed' ELSE 'changed' END AS kind,
        concat_ws(',',
            CASE WHEN a.title IS DISTINCT FROM b.title THEN 'title' END,
            CASE WHEN a.description IS DISTINCT FROM b.description THEN 'description' END,
            CASE WHEN a.status IS DISTINCT FROM b.status THEN 'status' END,
            CASE WHEN a.due_text IS DISTINCT FROM b.due_text THEN 'due_date' END,
            CASE WHEN a.owner_id IS DISTINCT FROM b.owner_id THEN 'owner_id' END,
            CASE WHEN a.owner_email IS DISTINCT FROM b.owner_email THEN 'owner_email' END,
            CASE WHEN a.project_id IS DISTINCT FROM b.project_id THEN 'project_id' END,
            CASE WHEN a.project_name IS DISTINCT FROM b.project_name THEN 'project_name' END,
            CASE WHEN a.created_text IS DISTINCT FROM b.created_text THEN 'created_at' END,
            CASE WHEN a.updated_text IS DISTINCT FROM b.updated_text THEN 'updated_at' END
        ) AS fields
    FROM (FROM days JOIN sighted ON run_date = previous_date) AS a
    FULL JOIN (FROM days JOIN sighted ON run_date = day) AS b USING (day, previous_date, id)
)
SELECT day AS run_date, id, previous_date, kind, CASE WHEN kind = 'changed' THEN fields END AS changed_fields
FROM compared
WHERE kind <> 'changed' OR fields <> ''
