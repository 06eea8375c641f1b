WITH day_reads AS (
    SELECT run_date, id, count(*) AS read_count,
        count(DISTINCT (title, description, status, due_date, owner, project, created_at, updated_at)) AS variant_count
    FROM task_landings
    GROUP BY run_date, id
)
SELECT run_date, id, CASE WHEN variant_count = 1 THEN 'repeated' ELSE 'conflicting' END AS issue,
    read_count, variant_count
FROM day_reads
WHERE read_count > 1
UNION ALL
SELECT run_date, id, 'skipped', 0, 0
FROM (SELECT id, min(run_date) AS first_day, max(run_date) AS last_day FROM day_reads GROUP BY id)
JOIN (SELECT DISTINCT run_date FROM day_reads) ON run_date BETWEEN first_day AND last_day
ANTI JOIN day_reads USING (run_date, id)
