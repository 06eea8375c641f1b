SELECT run_date, id, title, description, status, due_text AS due_date, owner_id, owner_email, owner_full_name,
    has_project, project_id, project_name, created_text AS created_at, updated_text AS updated_at
FROM documents
WHERE origin = 'pages'
