SELECT date_trunc('hour', changed_at) AS hour_start, project_key AS project_id, count(*) AS change_count,
    count(*) FILTER (op = 'create') AS create_count, count(*) FILTER (op = 'update') AS update_count,
    count(*) FILTER (op = 'delete') AS delete_count, count(DISTINCT id) AS task_count
FROM changed
GROUP BY 1, 2
