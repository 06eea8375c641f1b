WITH totals AS (
    SELECT snapshot_date, sum(overdue_count)::BIGINT AS total FROM daily_task_snapshot GROUP BY snapshot_date
), calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM totals
)
SELECT calendar_date, snapshot_date IS NOT NULL AS loaded, total AS total_overdue,
    last_value(total IGNORE NULLS) OVER (ORDER BY calendar_date) AS carried_overdue,
    (calendar_date - max(snapshot_date) OVER (ORDER BY calendar_date))::INTEGER AS days_stale,
    avg(total) OVER (ORDER BY calendar_date ROWS 6 PRECEDING) AS average_7d
FROM calendar LEFT JOIN totals ON snapshot_date = calendar_date
