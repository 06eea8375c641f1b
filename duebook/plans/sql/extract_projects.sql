WITH project_pages AS (
    SELECT page
    FROM judged_responses
    WHERE usable AND resource = 'projects'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id DESC) = 1
)
SELECT DATE '2026-07-16' AS run_date, (record ->> 'id')::BIGINT AS id, record ->> 'name' AS name,
    (record ->> 'is_active')::BOOLEAN AS is_active, (record ->> 'owner_id')::BIGINT AS owner_id,
    record ->> 'created_at' AS created_at, record ->> 'archived_at' AS archived_at
FROM (SELECT unnest(page -> '$.results[*]') AS record FROM project_pages)
