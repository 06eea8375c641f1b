-- Every saved response with its body as JSON, if that is an object, and whether it is usable.
SELECT *, coalesce(http_status = 200 AND json_type(page, '$.results') = 'ARRAY', false) AS usable
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS page
    FROM api_pages
)
