WITH totals AS (
    SELECT project_id, snapshot_date, sum(overdue_count)::BIGINT AS total_overdue
    FROM daily_task_snapshot
    GROUP BY project_id, snapshot_date
), judged AS (
    SELECT today.*, median(past.total_overdue::DOUBLE) AS baseline_median,
        mad(past.total_overdue::DOUBLE) AS baseline_deviation
    FROM totals AS today
    JOIN totals AS past
        ON past.project_id = today.project_id AND today.snapshot_date - past.snapshot_date BETWEEN 1 AND 14
    GROUP BY ALL
    HAVING count(*) >= 7
)
SELECT *, CASE WHEN total_overdue > baseline_median THEN 'up' ELSE 'down' END AS direction
FROM judged
WHERE abs(total_overdue - baseline_median) > 3 * greatest(baseline_deviation, 1)
