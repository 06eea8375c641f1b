SELECT from_owner_id, owner_id AS to_owner_id, count(*) AS handoff_count, count(DISTINCT id) AS task_count,
    count(*) FILTER (was_overdue) AS overdue_count, max(run_date) AS last_handoff
FROM (
    SELECT *, lag(owner_id) OVER task AS from_owner_id, lag(overdue) OVER task AS was_overdue
    FROM sighted
    WHERE owner_id >= 0
    WINDOW task AS (PARTITION BY id ORDER BY run_date)
)
WHERE from_owner_id <> owner_id
GROUP BY from_owner_id, owner_id
