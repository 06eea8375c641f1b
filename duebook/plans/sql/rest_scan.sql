WITH completed AS (
    SELECT listing_id, page_no, page -> '$.results[*]' AS records
    FROM walked_pages
    WHERE resource = 'tasks'
    QUALIFY count(stop) OVER (PARTITION BY listing_id) = 0
)
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY page_no, place) AS record_no, page_no,
    (record ->> 'id')::BIGINT AS id, record ->> 'status' AS status, record ->> 'updated_at' AS updated_at,
    (record ->> '$.owner.id')::BIGINT AS owner_id, (record ->> '$.project.id')::BIGINT AS project_id
FROM (SELECT listing_id, page_no, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM completed)
