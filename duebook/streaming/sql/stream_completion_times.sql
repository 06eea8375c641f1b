SELECT opened.change_id, opened.id, opened.project_key AS project_id, opened.changed_at AS opened_at,
    min(done.changed_at) AS done_at,
    (epoch_us(min(done.changed_at)) - epoch_us(opened.changed_at)) // 1000000 AS seconds_to_done
FROM changed AS opened
LEFT JOIN changed AS done
    ON done.id = opened.id AND done.op = 'update' AND done.status = 'done'
    AND done.changed_at BETWEEN opened.changed_at AND opened.changed_at + INTERVAL 336 HOUR
WHERE opened.op = 'create'
GROUP BY 1, 2, 3, 4
