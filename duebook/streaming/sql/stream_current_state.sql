SELECT id, change_id, changed_at, title, status, due_date, owner_id, owner_email, project_id, project_name
FROM changed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'delete'
