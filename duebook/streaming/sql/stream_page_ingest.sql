SELECT url, record_no, response_id, id, title, status, due_date, updated_at,
    owner.id AS owner_id, project.id AS project_id
FROM extracted
