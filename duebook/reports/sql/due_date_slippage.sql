SELECT id, count(*) FILTER (due_date > old_due) AS postponed_count,
    count(*) FILTER (due_date < old_due) AS advanced_count,
    count(*) FILTER (old_due < run_date AND due_date >= run_date AND status <> 'done') AS rescued_count,
    arg_min(due_date, run_date) AS first_due_date, arg_max(due_date, run_date) AS last_due_date,
    (last_due_date - first_due_date)::INTEGER AS net_slip_days
FROM (
    SELECT *, lag(due_date) OVER (PARTITION BY id ORDER BY run_date) AS old_due FROM sighted WHERE due_date IS NOT NULL
)
GROUP BY id
HAVING count(DISTINCT due_date) > 1
