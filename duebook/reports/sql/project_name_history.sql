WITH days AS (
    SELECT project_id, day, max(project_name) AS project_name
    FROM (
        SELECT snapshot_date AS day, project_id, project_name FROM daily_task_snapshot
        UNION ALL
        SELECT run_date, project.id, project.name FROM task_landings
    )
    WHERE project_id > 0 AND project_name IS NOT NULL
    GROUP BY project_id, day
), periods AS (
    SELECT project_id, min(day) AS first_seen, max(day) AS last_seen, project_name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY day)
            - row_number() OVER (PARTITION BY project_id, project_name ORDER BY day) AS period
        FROM days
    )
    GROUP BY project_id, project_name, period
)
SELECT *, lag(project_name) OVER project AS previous_name, lead(first_seen) OVER project IS NULL AS is_latest
FROM periods
WINDOW project AS (PARTITION BY project_id ORDER BY first_seen)
