-- The snapshot of every landing and of the saved pages, and which of its groups the history accepts.
SELECT origin, run_date AS snapshot_date, counted_project_id AS project_id, counted_project_name AS project_name,
    owner_id, owner_email, status, count(id) AS task_count, count(*) FILTER (overdue) AS overdue_count,
    coalesce(counted_project_id >= 0 AND owner_id >= 0, false)
        AND counted_project_name IS NOT NULL AND owner_email IS NOT NULL AND status IS NOT NULL AS accepted
FROM documents
WHERE origin <> 'feed'
GROUP BY origin, run_date, counted_project_id, counted_project_name, owner_id, owner_email, status
