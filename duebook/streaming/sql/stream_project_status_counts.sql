WITH winners AS (
    SELECT * FROM task_changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), applied AS (
    SELECT * FROM winners AS w WHERE NOT EXISTS (FROM raw_tasks AS s WHERE s.id = w.id AND s.updated_at > w.changed_at)
)
SELECT coalesce(project_name, '(no project)') AS project_name, status, count(*) AS task_count
FROM (
    SELECT project_name, status FROM raw_tasks WHERE id NOT IN (SELECT id FROM applied)
    UNION ALL
    SELECT project.name, status FROM applied WHERE op <> 'delete'
)
GROUP BY 1, 2
