WITH edits AS (
    SELECT change_id, id, changed_at, published_at, count(*) AS deliveries,
        epoch_us(published_at) - epoch_us(changed_at) AS delay
    FROM task_changes
    GROUP BY change_id, id, changed_at, published_at
), judged AS (
    SELECT *, EXISTS (
        FROM edits AS other
        WHERE other.id = edits.id AND other.changed_at > edits.changed_at AND other.published_at < edits.published_at
    ) AS overtaken
    FROM edits
)
SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS change_date, sum(deliveries)::BIGINT AS delivery_count,
    count(*) AS change_count, count(*) FILTER (delay > 3600000000) AS late_count,
    count(*) FILTER (overtaken) AS out_of_order_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_us,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_us, max(delay) AS max_delay_us
FROM judged
GROUP BY 1
