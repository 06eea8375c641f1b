WITH cells AS (
    SELECT run_date,
        unnest(['id', 'title', 'description', 'status', 'due_date', 'owner_id', 'owner_email', 'owner_full_name',
            'project_id', 'project_name', 'created_at', 'updated_at']) AS field,
        unnest([id::VARCHAR, title, description, status, due_text, owner_id::VARCHAR, owner_email, owner_full_name,
            project_id::VARCHAR, project_name, created_text, updated_text]) AS content,
        unnest([id < 0, false, false, false, due_date IS NULL, owner_id < 0, false, false,
            project_id < 0, false, created_exact IS NULL, updated_exact IS NULL]) AS invalid
    FROM landed
)
SELECT run_date, field, count(*) AS row_count, count(*) - count(content) AS null_count,
    count(*) FILTER (content = '') AS empty_count, count(*) FILTER (content <> '' AND invalid) AS invalid_count,
    count(DISTINCT content) AS distinct_count
FROM cells
GROUP BY run_date, field
