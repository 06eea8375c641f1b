SELECT owner_id,
    last(owner_email ORDER BY run_date, read_no) FILTER (owner_email IS NOT NULL) AS email,
    last(owner_full_name ORDER BY run_date, read_no) FILTER (owner_full_name IS NOT NULL) AS full_name,
    count(DISTINCT owner_email) AS email_count, min(run_date) AS first_seen, max(run_date) AS last_seen,
    count(DISTINCT id) FILTER (run_date = (SELECT max(run_date) FROM task_landings)) AS current_tasks
FROM landed
WHERE owner_id IS NOT NULL
GROUP BY owner_id
