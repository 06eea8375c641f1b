WITH judged AS (
    SELECT run_date,
        status IS NULL OR owner_email IS NULL OR coalesce(owner_id, -1) < 0 OR project_key < 0
            OR (coalesce(due_text, '') <> '' AND due_date IS NULL) AS bad_for_both,
        has_project AND (project_id IS NULL OR project_name IS NULL) AS bad_for_history,
        NOT loadable AS bad_for_tasks
    FROM landed
), days AS (
    SELECT run_date, count(*) AS document_count,
        count(*) FILTER (bad_for_both OR bad_for_history) AS history_bad,
        count(*) FILTER (bad_for_both OR bad_for_tasks) AS tasks_bad
    FROM judged
    GROUP BY run_date
)
SELECT run_date, 'daily_task_snapshot' AS table_name, document_count, history_bad AS bad_count,
    history_bad = 0 AS accepted,
    CASE WHEN history_bad = 0 THEN document_count
        ELSE (SELECT coalesce(sum(task_count), 0)::BIGINT FROM daily_task_snapshot WHERE snapshot_date = run_date)
    END AS tasks_after
FROM days
UNION ALL
SELECT run_date, 'raw_tasks', document_count, tasks_bad, tasks_bad = 0,
    coalesce(
        last_value(CASE WHEN tasks_bad = 0 THEN document_count END IGNORE NULLS) OVER (ORDER BY run_date),
        (SELECT count(*) FROM raw_tasks)
    )
FROM days
