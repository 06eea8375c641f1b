WITH kept AS (
    SELECT filter_id, coalesce(project_name, '(no project)') AS project_name, status, id
    FROM project_filters
    JOIN raw_tasks ON coalesce(selected_project, '') IN ('', '__all__', coalesce(project_name, '(no project)'))
)
SELECT filter_id, project_name, status, count(id) AS task_count,
    row_number() OVER (PARTITION BY filter_id ORDER BY project_name, status) AS position
FROM (SELECT DISTINCT filter_id, project_name FROM kept)
JOIN (SELECT DISTINCT filter_id, status FROM kept) USING (filter_id)
LEFT JOIN kept USING (filter_id, project_name, status)
GROUP BY filter_id, project_name, status
