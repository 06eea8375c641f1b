WITH damaged AS (
    SELECT snapshot_date, count(*) AS rows_before, sum(overdue_count)::BIGINT AS overdue_before
    FROM daily_task_snapshot
    GROUP BY snapshot_date
), repaired AS (
    SELECT snapshot_date, count(*) AS rows_after, sum(overdue_count)::BIGINT AS overdue_after
    FROM (SELECT DISTINCT * FROM daily_task_snapshot)
    GROUP BY snapshot_date
)
SELECT snapshot_date, rows_before, rows_after, overdue_before, overdue_after, rows_after < rows_before AS rewritten
FROM damaged JOIN repaired USING (snapshot_date)
