SELECT coalesce(project_id, 0) AS project_id, outlook_date,
    count(*) FILTER (status <> 'done' AND due_date = outlook_date) AS falling_due,
    count(*) FILTER (status <> 'done' AND due_date < outlook_date) AS overdue_count
FROM (SELECT *, DATE '2026-07-01' + unnest(range(30))::INTEGER AS outlook_date FROM raw_tasks)
GROUP BY 1, 2
