WITH totals AS (
    SELECT owner_id, project_id, snapshot_date, sum(overdue_count)::BIGINT AS overdue,
        dense_rank() OVER (ORDER BY snapshot_date) AS day_no
    FROM daily_task_snapshot
    GROUP BY owner_id, project_id, snapshot_date
), marked AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY owner_id, project_id ORDER BY day_no) AS streak
    FROM totals
    WHERE overdue > 0
)
SELECT owner_id, project_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
    count(*)::INTEGER AS snapshot_days, max(overdue) AS peak_overdue,
    max(snapshot_date) = (SELECT max(snapshot_date) FROM daily_task_snapshot) AS ongoing
FROM marked
GROUP BY owner_id, project_id, streak
