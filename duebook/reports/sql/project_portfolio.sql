WITH project_pages AS (
    SELECT response_id, page -> '$.results[*]' AS records
    FROM judged_responses
    WHERE usable AND resource = 'projects'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id DESC) = 1
), projects AS (
    SELECT (record ->> 'id')::BIGINT AS project_id, record
    FROM (SELECT response_id, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM project_pages)
    WHERE project_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY response_id DESC, place DESC) = 1
)
SELECT project_id, record IS NOT NULL AS listed, record ->> 'name' AS project_name,
    (record ->> 'is_active')::BOOLEAN AS is_active, count(id) AS task_count,
    count(*) FILTER (status <> 'done') AS open_count,
    count(*) FILTER (status <> 'done' AND due_date < DATE '2026-06-30') AS overdue_count,
    count(DISTINCT owner_id) AS owner_count, max(updated_at AT TIME ZONE 'UTC') AS last_activity
FROM projects FULL JOIN (FROM raw_tasks WHERE project_id IS NOT NULL) USING (project_id)
GROUP BY project_id, record
