SELECT run_date, project_key AS project_id, from_status, status AS to_status, count(*) AS task_count,
    CASE WHEN status = 'done' THEN 'completed' WHEN from_status = 'done' THEN 'reopened' ELSE 'moved' END AS kind
FROM (
    SELECT *, lag(status) OVER (PARTITION BY id ORDER BY run_date) AS from_status FROM sighted WHERE status IS NOT NULL
)
WHERE from_status <> status
GROUP BY run_date, project_key, from_status, status
