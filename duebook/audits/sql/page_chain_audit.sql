WITH answering AS (
    SELECT listing_id, resource, count(DISTINCT url) FILTER (usable) AS urls FROM judged_responses GROUP BY 1, 2
)
SELECT listing_id, resource, coalesce(max(stop), 'complete') AS outcome, max(url) FILTER (stop IS NOT NULL) AS stop_url,
    count(*) FILTER (stop IS NULL) AS page_count,
    coalesce(sum(json_array_length(page, '$.results')) FILTER (stop IS NULL), 0)::BIGINT AS record_count,
    urls - page_count AS unreached_pages, max((page ->> 'count')::BIGINT) FILTER (page_no = 1) AS declared_count
FROM walked_pages JOIN answering USING (listing_id, resource)
GROUP BY listing_id, resource, urls
