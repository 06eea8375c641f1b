WITH judged AS (
    SELECT run_date, 'daily_task_snapshot' AS table_name,
        concat_ws(',',
            CASE WHEN counted_project_id IS NULL THEN 'missing_project_id' END,
            CASE WHEN counted_project_name IS NULL THEN 'missing_project_name' END,
            CASE WHEN owner_id IS NULL THEN 'missing_owner_id' END,
            CASE WHEN owner_email IS NULL THEN 'missing_owner_email' END,
            CASE WHEN status IS NULL THEN 'missing_status' END,
            CASE WHEN project_id < 0 THEN 'negative_project_id' END,
            CASE WHEN owner_id < 0 THEN 'negative_owner_id' END
        ) AS violations
    FROM landed
    UNION ALL
    SELECT run_date, 'raw_tasks',
        concat_ws(',',
            CASE WHEN title IS NULL THEN 'missing_title' END,
            CASE WHEN description IS NULL THEN 'missing_description' END,
            CASE WHEN status IS NULL THEN 'missing_status' END,
            CASE WHEN owner_id IS NULL THEN 'missing_owner_id' END,
            CASE WHEN owner_email IS NULL THEN 'missing_owner_email' END,
            CASE WHEN created_at IS NULL THEN 'missing_created_at' END,
            CASE WHEN updated_at IS NULL THEN 'missing_updated_at' END,
            CASE WHEN id < 0 THEN 'negative_id' END,
            CASE WHEN owner_id < 0 THEN 'negative_owner_id' END,
            CASE WHEN project_id < 0 THEN 'negative_project_id' END
        )
    FROM landed
)
SELECT *, count(*) AS document_count FROM judged WHERE violations <> '' GROUP BY ALL
