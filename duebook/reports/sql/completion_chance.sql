WITH RECURSIVE moves AS (
    SELECT a.project_key AS project_id, a.status AS source, b.status AS target, count(*) AS steps
    FROM sighted AS a JOIN sighted AS b ON b.id = a.id AND b.run_date = a.run_date + 1
    WHERE a.status <> 'done' AND b.status IS NOT NULL
    GROUP BY 1, 2, 3
), chances AS (
    SELECT DISTINCT project_id, source, 0 AS day_no, 0::DOUBLE AS chance FROM moves
    UNION ALL
    SELECT moves.project_id, moves.source, own.day_no + 1,
        sum(steps * CASE WHEN target = 'done' THEN 1 ELSE coalesce(onward.chance, 0) END) / sum(steps)
    FROM moves
    JOIN chances AS own ON own.project_id = moves.project_id AND own.source = moves.source AND own.day_no < 30
    LEFT JOIN chances AS onward ON onward.project_id = moves.project_id AND onward.source = moves.target
    GROUP BY 1, 2, 3
)
SELECT project_id, source AS status, step_count,
    max(chance) FILTER (day_no = 7) AS chance_7d, max(chance) FILTER (day_no = 30) AS chance_30d
FROM chances
JOIN (SELECT project_id, source, sum(steps)::BIGINT AS step_count FROM moves GROUP BY 1, 2) USING (project_id, source)
GROUP BY 1, 2, 3
