-- The latest usable response of each task url.
SELECT url, response_id, page
FROM judged_responses
WHERE usable AND resource = 'tasks'
QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id DESC) = 1
