SELECT id, title, description, status, due_date, owner_id, owner_email, project_id, project_name, created_at, updated_at
FROM documents
WHERE origin = 'pages' AND loadable
