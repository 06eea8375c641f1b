-- The task documents on the saved pages.
SELECT url, response_id, record_no::INTEGER AS record_no, document.*
FROM (
    SELECT url, response_id, unnest(records) AS document, generate_subscripts(records, 1) AS record_no
    FROM (
        SELECT url, response_id, json_transform(page -> 'results', '[{
            "id": "BIGINT", "title": "VARCHAR", "description": "VARCHAR", "status": "VARCHAR", "due_date": "VARCHAR",
            "owner": {"id": "BIGINT", "email": "VARCHAR", "full_name": "VARCHAR"},
            "project": {"id": "BIGINT", "name": "VARCHAR"},
            "created_at": "VARCHAR", "updated_at": "VARCHAR"
        }]') AS records
        FROM task_pages
    )
)
