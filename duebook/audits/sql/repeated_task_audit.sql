SELECT id, sum(copies)::BIGINT AS row_count, count(*) AS variant_count,
    max(updated_at AT TIME ZONE 'UTC') AS last_updated_at
FROM (SELECT *, count(*) AS copies FROM raw_tasks GROUP BY ALL)
GROUP BY id
HAVING sum(copies) > 1
