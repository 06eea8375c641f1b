WITH fresh AS (
    SELECT * EXCLUDE (origin, accepted) FROM snapshot_groups WHERE origin = 'pages' AND accepted
)
SELECT * FROM daily_task_snapshot WHERE snapshot_date NOT IN (SELECT snapshot_date FROM fresh)
UNION ALL
SELECT * FROM fresh
