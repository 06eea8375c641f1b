WITH expected AS (
    SELECT *
    FROM (SELECT DISTINCT run_date AS day FROM task_landings) JOIN changed ON changed_at < day
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT e.day AS run_date, e.id,
    CASE
        WHEN e.op = 'delete' THEN CASE WHEN s.id IS NOT NULL THEN 'not_deleted' END
        WHEN s.id IS NULL THEN 'not_landed'
        WHEN e.status IS DISTINCT FROM s.status OR e.due_text IS DISTINCT FROM s.due_text
            OR e.owner_id IS DISTINCT FROM s.owner_id OR e.project_id IS DISTINCT FROM s.project_id THEN 'differs'
    END AS issue,
    e.change_id
FROM expected AS e LEFT JOIN sighted AS s ON s.run_date = e.day AND s.id = e.id
WHERE issue IS NOT NULL
