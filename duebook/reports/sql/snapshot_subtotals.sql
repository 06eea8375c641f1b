SELECT snapshot_date, level,
    CASE WHEN level IN ('project', 'project_status') THEN project_id END AS project_id,
    CASE WHEN level = 'owner' THEN owner_id END AS owner_id,
    CASE WHEN level IN ('status', 'project_status') THEN status END AS status,
    sum(task_count)::BIGINT AS task_count, sum(overdue_count)::BIGINT AS overdue_count,
    count(DISTINCT owner_id) AS owner_count
FROM (SELECT *, unnest(['day', 'project', 'owner', 'status', 'project_status']) AS level FROM daily_task_snapshot)
GROUP BY 1, 2, 3, 4, 5
