SELECT id, title, description, status, due_date, owner_id, owner_email,
    CASE WHEN NOT isnan(project_id) THEN project_id::BIGINT END AS project_id, project_name,
    date_trunc('second', created_at AT TIME ZONE 'UTC') AS created_at,
    date_trunc('second', updated_at AT TIME ZONE 'UTC') AS updated_at
FROM staged_tasks
WHERE id >= 0 AND owner_id >= 0
    AND title IS NOT NULL AND description IS NOT NULL AND status IS NOT NULL AND owner_email IS NOT NULL
    AND created_at IS NOT NULL AND updated_at IS NOT NULL
    AND (project_id IS NULL OR isnan(project_id)
        OR (project_id >= 0 AND project_id < 2 ** 53 AND project_id = floor(project_id)))
