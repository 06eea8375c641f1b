WITH tasks AS (
    SELECT coalesce(project_name, '(no project)') AS label, status, id FROM raw_tasks
), project_labels AS (
    SELECT DISTINCT label FROM tasks
), cells AS (
    SELECT label, unnest((SELECT list(DISTINCT status) FROM tasks)) AS status FROM project_labels
)
SELECT 'trend' AS dataset, row_number() OVER (ORDER BY snapshot_date) AS position, snapshot_date::VARCHAR AS label,
    NULL::VARCHAR AS detail, sum(overdue_count)::BIGINT AS amount
FROM daily_task_snapshot
GROUP BY snapshot_date
UNION ALL
SELECT 'options', 1, 'All projects', '__all__', NULL
UNION ALL
SELECT 'options', 1 + row_number() OVER (ORDER BY label), label, label, NULL FROM project_labels
UNION ALL
SELECT 'matrix', row_number() OVER (ORDER BY label, status), label, status, count(id)
FROM cells LEFT JOIN tasks USING (label, status)
GROUP BY label, status
