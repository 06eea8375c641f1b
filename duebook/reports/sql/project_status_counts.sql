SELECT *, row_number() OVER (ORDER BY project_name, status) AS position
FROM (
    SELECT coalesce(project_name, '(no project)') AS project_name, status, count(*) AS task_count
    FROM raw_tasks
    GROUP BY 1, 2
)
