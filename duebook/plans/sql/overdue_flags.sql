SELECT read_no, run_date AS snapshot_date, id, status, owner_id, owner_email,
    counted_project_id AS project_id, counted_project_name AS project_name, due_date, overdue AS is_overdue,
    (CASE WHEN overdue THEN run_date - due_date ELSE 0 END)::INTEGER AS days_overdue, updated_exact AS updated_at
FROM landed
