WITH states AS (
    SELECT *
    FROM changed
    WHERE changed_at < TIMESTAMP '2026-07-16'
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), pieces AS (
    SELECT id, due_date, owner_id, greatest(changed_at, (due_date + 1)::TIMESTAMP) AS piece_start,
        lead(changed_at, 1, TIMESTAMP '2026-07-16') OVER (PARTITION BY id ORDER BY changed_at) AS piece_end
    FROM states
    QUALIFY op <> 'delete' AND status <> 'done' AND due_date IS NOT NULL AND piece_start < piece_end
), marked AS (
    SELECT *, piece_start IS DISTINCT FROM lag(piece_end) OVER (PARTITION BY id ORDER BY piece_start) AS opens
    FROM pieces
)
SELECT id, min(piece_start) AS raised_at, nullif(max(piece_end), TIMESTAMP '2026-07-16') AS cleared_at,
    first(due_date ORDER BY piece_start) AS due_date, first(owner_id ORDER BY piece_start) AS owner_id
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY piece_start) AS period FROM marked)
GROUP BY id, period
