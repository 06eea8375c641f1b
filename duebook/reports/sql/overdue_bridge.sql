WITH days AS (
    SELECT run_date AS day, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT run_date FROM task_landings)
    QUALIFY previous_date IS NOT NULL
), tasks AS (
    SELECT day, CASE WHEN a.overdue THEN a.project_key END AS was_in,
        CASE WHEN b.overdue THEN b.project_key END AS is_in,
        b.run_date IS NOT NULL AS present, b.status IS NOT DISTINCT FROM 'done' AS done
    FROM (FROM days JOIN sighted ON run_date = previous_date) AS a
    FULL JOIN (FROM days JOIN sighted ON run_date = day) AS b USING (day, id)
)
SELECT day AS run_date, project_id,
    count(*) FILTER (was_in = project_id) AS opening,
    count(*) FILTER (was_in IS NULL) AS became_overdue,
    count(*) FILTER (was_in <> project_id) AS moved_in,
    count(*) FILTER (is_in <> project_id) AS moved_out,
    count(*) FILTER (done) AS completed,
    count(*) FILTER (is_in IS NULL AND present AND NOT done) AS cleared,
    count(*) FILTER (NOT present) AS vanished,
    count(*) FILTER (is_in = project_id) AS closing
FROM (SELECT *, unnest(list_distinct([was_in, is_in])) AS project_id FROM tasks)
WHERE project_id IS NOT NULL
GROUP BY day, project_id
