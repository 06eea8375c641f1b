SELECT coalesce(project_name, '(no project)') AS project_name,
    count(*) FILTER (status = 'todo') AS todo,
    count(*) FILTER (status = 'in_progress') AS in_progress,
    count(*) FILTER (status = 'in_review') AS in_review,
    count(*) FILTER (status = 'blocked') AS blocked,
    count(*) FILTER (status = 'done') AS done,
    count(*) FILTER (status NOT IN ('todo', 'in_progress', 'in_review', 'blocked', 'done')) AS other,
    count(*) AS total
FROM raw_tasks
GROUP BY 1
