-- The task documents of all three origins, flat and typed, with the texts as they came beside them.
WITH nested AS (
    SELECT 'landing' AS origin, * FROM task_landings
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM task_changes
    UNION ALL BY NAME
    SELECT 'pages' AS origin, DATE '2026-07-16' AS run_date, * FROM extracted
), formats AS (
    SELECT *,
        '\d{4}-\d\d?-\d\d?' AS date_format,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)'
            AS time_format
    FROM nested
), typed AS (
    SELECT origin, read_no, run_date, change_id, op,
        changed_at AT TIME ZONE 'UTC' AS changed_at,
        published_at AT TIME ZONE 'UTC' AS published_at,
        id, title, description, status,
        owner.id AS owner_id, owner.email AS owner_email, owner.full_name AS owner_full_name,
        project IS NOT NULL AS has_project, project.id AS project_id, project.name AS project_name,
        due_date AS due_text, created_at AS created_text, updated_at AS updated_text,
        CASE WHEN regexp_full_match(due_date, date_format) AND due_date NOT LIKE '0000%'
            THEN try_cast(due_date AS DATE) END AS due_date,
        CASE WHEN regexp_full_match(created_at, time_format) AND created_at NOT LIKE '0000%'
            THEN try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_exact,
        CASE WHEN regexp_full_match(updated_at, time_format) AND updated_at NOT LIKE '0000%'
            THEN try_cast(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS updated_exact
    FROM formats
)
SELECT *,
    date_trunc('second', created_exact) AS created_at,
    date_trunc('second', updated_exact) AS updated_at,
    coalesce(project_id, 0) AS project_key,
    CASE WHEN has_project THEN project_id ELSE 0 END AS counted_project_id,
    CASE WHEN has_project THEN project_name ELSE '(no project)' END AS counted_project_name,
    coalesce(due_date < run_date AND status <> 'done', false) AS overdue,
    coalesce(id >= 0 AND owner_id >= 0 AND coalesce(project_id, 0) >= 0, false)
        AND title IS NOT NULL AND description IS NOT NULL AND status IS NOT NULL AND owner_email IS NOT NULL
        AND created_exact IS NOT NULL AND updated_exact IS NOT NULL AS loadable
FROM typed
