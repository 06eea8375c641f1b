WITH boundaries AS (
    SELECT *
    FROM changed
    WINDOW task AS (PARTITION BY id ORDER BY changed_at, change_id)
    QUALIFY op = 'delete' OR coalesce(lag(op) OVER task, 'delete') = 'delete'
        OR status IS DISTINCT FROM lag(status) OVER task
), stays AS (
    SELECT project_key, status,
        (epoch_us(lead(changed_at) OVER task) - epoch_us(changed_at)) / 3.6e9 AS stay_hours
    FROM boundaries
    WINDOW task AS (PARTITION BY id ORDER BY changed_at, change_id)
    QUALIFY op <> 'delete'
)
SELECT project_key AS project_id, status, count(stay_hours) AS finished_stays,
    count(*) - count(stay_hours) AS unfinished_stays,
    sum(stay_hours) AS total_hours, avg(stay_hours) AS mean_hours, max(stay_hours) AS max_hours
FROM stays
GROUP BY project_key, status
