SELECT snapshot_date, project_id,
    (row_number() OVER (PARTITION BY snapshot_date, project_id ORDER BY overdue DESC, owner_id))::INTEGER AS place,
    owner_id, owner_email, overdue AS overdue_count,
    overdue / sum(overdue) OVER (PARTITION BY snapshot_date, project_id) AS overdue_share
FROM (
    SELECT snapshot_date, project_id, owner_id, max(owner_email) AS owner_email, sum(overdue_count)::BIGINT AS overdue
    FROM daily_task_snapshot
    GROUP BY snapshot_date, project_id, owner_id
)
WHERE overdue > 0
QUALIFY place <= 3
