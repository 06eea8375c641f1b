SELECT *, done_count / created_count AS done_share,
    (sum(created_count) OVER (PARTITION BY project_id ORDER BY cohort_week))::BIGINT AS created_to_date
FROM (
    SELECT date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS cohort_week,
        coalesce(project_id, 0) AS project_id,
        count(*) AS created_count, count(*) FILTER (status = 'done') AS done_count,
        count(*) FILTER (status <> 'done' AND due_date < DATE '2026-06-30') AS overdue_count
    FROM raw_tasks
    GROUP BY 1, 2
)
