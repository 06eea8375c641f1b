WITH RECURSIVE open_tasks AS (
    SELECT * FROM raw_tasks WHERE project_id IS NOT NULL AND status <> 'done'
), links AS (
    SELECT DISTINCT owner_id, project_id FROM open_tasks
), reach AS (
    SELECT owner_id AS origin_id, owner_id FROM links
    UNION
    SELECT reach.origin_id, colleague.owner_id
    FROM reach
    JOIN links AS own ON own.owner_id = reach.owner_id
    JOIN links AS colleague ON colleague.project_id = own.project_id AND colleague.owner_id > reach.origin_id
), members AS (
    SELECT owner_id, min(origin_id) AS cluster_id FROM reach GROUP BY owner_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT owner_id) AS owner_count, count(DISTINCT project_id) AS project_count,
        count(*) AS open_count, count(*) FILTER (due_date < DATE '2026-06-30') AS overdue_count
    FROM open_tasks JOIN members USING (owner_id)
    GROUP BY cluster_id
)
SELECT * FROM members JOIN clusters USING (cluster_id)
