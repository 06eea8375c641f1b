WITH observations AS (
    SELECT coalesce(project_id, 0) AS project_id, status = 'done' AS completed,
        CASE WHEN status = 'done' THEN (updated_at AT TIME ZONE 'UTC')::DATE ELSE DATE '2026-06-30' END
            - (created_at AT TIME ZONE 'UTC')::DATE AS age
    FROM raw_tasks
), steps AS (
    SELECT project_id, age_days, count(*) FILTER (age >= age_days) AS at_risk,
        count(*) FILTER (completed AND age = age_days) AS completed_count
    FROM (SELECT DISTINCT project_id, age::INTEGER AS age_days FROM observations WHERE completed AND age >= 0)
    JOIN observations USING (project_id)
    GROUP BY project_id, age_days
)
SELECT *, product(1 - completed_count / at_risk) OVER (PARTITION BY project_id ORDER BY age_days) AS still_open
FROM steps
