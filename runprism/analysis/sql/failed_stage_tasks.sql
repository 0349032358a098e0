SELECT app_id, attempt_id, stage_id, stage_attempt_id, task_id,
    row_number() OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt_id ORDER BY task_id) AS row_no,
    task_index, t.status, executor_id, host, duration AS duration_ms, error_message,
    if(task_index IS NULL, NULL, count(*) FILTER (t.status = 'FAILED')
        OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt_id, task_index)) AS index_failures,
    if(host IS NULL, NULL, count(*) FILTER (t.status = 'FAILED')
        OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt_id, host)) AS host_failures
FROM {{current_tasks}} t JOIN {{current_stages}} s USING (app_id, attempt_id, stage_id, stage_attempt_id)
WHERE s.status = 'FAILED'
