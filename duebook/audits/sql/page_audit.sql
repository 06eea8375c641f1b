SELECT response_id, resource, url,
    CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN page IS NULL THEN 'bad_json'
        WHEN NOT usable THEN 'no_results'
        WHEN response_id < max(response_id) OVER (PARTITION BY resource, url, usable) THEN 'superseded'
        ELSE 'used'
    END AS outcome,
    CASE WHEN usable THEN json_array_length(page, '$.results')::INTEGER END AS record_count
FROM judged_responses
