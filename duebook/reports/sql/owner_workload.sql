SELECT owner_id, last(owner_email ORDER BY updated_at, owner_email) AS owner_email, count(*) AS task_count,
    count(*) FILTER (is_open) AS open_count,
    count(*) FILTER (is_open AND due_date < as_of) AS overdue_count,
    count(*) FILTER (is_open AND due_date - as_of BETWEEN 0 AND 6) AS due_soon_count,
    count(*) FILTER (is_open AND as_of - (updated_at AT TIME ZONE 'UTC')::DATE > 30) AS stale_count,
    count(DISTINCT project_id) FILTER (is_open) AS project_count,
    min(due_date) FILTER (is_open AND due_date < as_of) AS oldest_due_date
FROM (SELECT *, status <> 'done' AS is_open, DATE '2026-06-30' AS as_of FROM raw_tasks)
GROUP BY owner_id
