WITH completions AS (
    SELECT *, updated_exact::DATE - created_exact::DATE AS lead_days
    FROM sighted
    WHERE status IS NOT NULL
    QUALIFY status = 'done' AND lag(status) OVER (PARTITION BY id ORDER BY run_date) <> 'done'
), weeks AS (
    SELECT date_trunc('week', run_date)::DATE AS week_start, project_key AS project_id, count(*) AS completed_count,
        count(*) FILTER (updated_exact::DATE <= due_date) AS on_time_count,
        list(lead_days::INTEGER ORDER BY lead_days) FILTER (lead_days IS NOT NULL) AS leads
    FROM completions
    GROUP BY 1, 2
)
SELECT * EXCLUDE (leads), leads[(len(leads) + 1) // 2] AS median_lead_days,
    leads[(85 * len(leads) + 99) // 100] AS p85_lead_days
FROM weeks
