SELECT 1::BIGINT AS position, 'All projects' AS label, '__all__' AS value
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY label), label, label
FROM (SELECT DISTINCT coalesce(project_name, '(no project)') AS label FROM raw_tasks)
