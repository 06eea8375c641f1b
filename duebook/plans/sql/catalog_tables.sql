WITH steps (step_no, loaded_through) AS (
    VALUES (1, NULL), (2, DATE '2026-07-14'), (3, DATE '2026-07-15'), (4, DATE '2026-07-15')
), fresh AS (
    SELECT step_no, snapshot_date, task_count
    FROM snapshot_groups JOIN steps ON snapshot_date BETWEEN DATE '2026-07-14' AND loaded_through
    WHERE origin = 'landing' AND accepted
), stored AS (
    SELECT unnest([1, 2, 3, 4]) AS step_no, snapshot_date, task_count FROM daily_task_snapshot
), days AS (
    SELECT step_no, snapshot_date, sum(task_count) AS tasks
    FROM (SELECT * FROM stored ANTI JOIN fresh USING (step_no, snapshot_date) UNION ALL SELECT * FROM fresh)
    WHERE step_no < 4 OR snapshot_date <> DATE '2026-07-01'
    GROUP BY step_no, snapshot_date
)
SELECT step_no, 'daily_task_snapshot' AS table_name,
    coalesce(max_by(tasks, snapshot_date), 0)::BIGINT AS task_count, count(snapshot_date) AS day_count
FROM steps LEFT JOIN days USING (step_no)
GROUP BY step_no
UNION ALL
SELECT step_no, 'raw_tasks',
    CASE WHEN step_no = 1 THEN (SELECT count(*) FROM raw_tasks)
        ELSE (SELECT count(*) FROM landed WHERE run_date = loaded_through AND loadable) END,
    NULL
FROM steps
