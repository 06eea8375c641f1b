WITH days AS (
    SELECT snapshot_date, count(*) AS rows_before, snapshot_date > max(snapshot_date) OVER () - 28 AS recent
    FROM daily_task_snapshot
    GROUP BY snapshot_date
)
SELECT snapshot_date,
    CASE
        WHEN recent THEN 'recent'
        WHEN snapshot_date = max(snapshot_date) OVER (PARTITION BY recent, date_trunc('week', snapshot_date))
            THEN 'weekly'
        ELSE 'dropped'
    END AS action,
    rows_before,
    CASE WHEN action = 'dropped' THEN 0 ELSE rows_before END AS rows_after
FROM days
