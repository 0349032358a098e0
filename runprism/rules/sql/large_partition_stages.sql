WITH flows AS (
    SELECT app_id, attempt_id, stage_id, stage_attempt_id, task_id, unnest([1, 2, 3, 4]) AS place,
        unnest(['input', 'output', 'shuffle_read', 'shuffle_write']) AS flow,
        unnest([input_bytes, output_bytes, shuffle_read_bytes, shuffle_write_bytes]) AS bytes
    FROM {{current_tasks}}
)
SELECT app_id, attempt_id, stage_id, stage_attempt_id, count(DISTINCT task_id) AS large_tasks, max(bytes) AS max_bytes,
    first(task_id ORDER BY bytes DESC, task_id) AS task_id, first(flow ORDER BY bytes DESC, task_id, place) AS flow
FROM flows
WHERE bytes > 5368709120
GROUP BY ALL
