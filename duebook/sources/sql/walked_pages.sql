-- Each listing followed from its first url, one row per url reached. A walk stops on a url that has no
-- page or that it has visited before, and after a page without a next link.
WITH RECURSIVE answers AS (
    SELECT listing_id, resource, url, page, nullif(page ->> 'next', '') AS next_url
    FROM judged_responses
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY listing_id, resource, url ORDER BY response_id DESC) = 1
), walk AS (
    SELECT listing_id, resource, arg_min(url, response_id) AS url, []::VARCHAR[] AS visited
    FROM api_pages
    GROUP BY listing_id, resource
    UNION ALL
    SELECT listing_id, resource, next_url, list_append(visited, url)
    FROM walk JOIN answers USING (listing_id, resource, url)
    WHERE next_url IS NOT NULL AND NOT list_contains(visited, url)
)
SELECT listing_id, resource, url, len(visited) + 1 AS page_no, page,
    CASE WHEN list_contains(visited, url) THEN 'loop' WHEN page IS NULL THEN 'broken' END AS stop
FROM walk LEFT JOIN answers USING (listing_id, resource, url)
