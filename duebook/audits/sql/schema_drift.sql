WITH records AS (
    SELECT response_id, unnest(page -> '$.results[*]') AS record,
        ['id', 'title', 'description', 'status', 'due_date', 'owner', 'project', 'created_at', 'updated_at'] AS expected
    FROM task_pages
)
SELECT field,
    CASE coalesce(json_type(record, '/' || replace(replace(field, '~', '~0'), '/', '~1')), 'ABSENT')
        WHEN 'ABSENT' THEN 'absent' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number'
    END AS json_type,
    list_contains(expected, field) AS declared, count(*) AS record_count, min(response_id) AS first_response_id
FROM (SELECT *, unnest(list_distinct(json_keys(record) || expected)) AS field FROM records)
GROUP BY 1, 2, 3
