WITH marked AS (
    SELECT *, coalesce(changed_at - lag(changed_at) OVER by_owner > INTERVAL 30 MINUTE, true) AS opens
    FROM changed
    WHERE owner_id IS NOT NULL
    WINDOW by_owner AS (PARTITION BY owner_id ORDER BY changed_at, change_id)
)
SELECT owner_id, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS change_count,
    count(DISTINCT id) AS task_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY owner_id ORDER BY changed_at) AS session_no FROM marked)
GROUP BY owner_id, session_no
