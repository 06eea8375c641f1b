SELECT label, project_id, count(*) AS task_count, count(*) OVER (PARTITION BY label) AS member_count,
    label NOT IN ('', '__all__') AS selectable
FROM (SELECT coalesce(project_name, '(no project)') AS label, project_id FROM raw_tasks)
GROUP BY label, project_id
QUALIFY member_count > 1 OR NOT selectable
