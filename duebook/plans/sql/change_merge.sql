WITH stored AS (
    SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at)
    FROM raw_tasks
), winners AS (
    SELECT *
    FROM changed
    WHERE loadable OR op = 'delete'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), applied AS (
    SELECT * FROM winners AS w WHERE NOT EXISTS (FROM stored AS s WHERE s.id = w.id AND s.updated_at > w.changed_at)
)
SELECT * FROM stored WHERE id NOT IN (SELECT id FROM applied)
UNION ALL
SELECT id, title, description, status, due_date, owner_id, owner_email, project_id, project_name, created_at, updated_at
FROM applied
WHERE op <> 'delete'
