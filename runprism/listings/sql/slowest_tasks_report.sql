SELECT app_id, attempt_id, stage_id, stage_attempt_id, task_id,
    row_number() OVER (
        PARTITION BY app_id, attempt_id, stage_id, stage_attempt_id ORDER BY run_time DESC NULLS LAST,
        task_id) AS row_no,
    coalesce(status, '') AS status, coalesce(executor_id, '') AS executor_id, coalesce(left(host, 20), '') AS host,
    {{duration_text: duration}} AS duration_text, {{duration_text: gc_time}} AS gc_text,
    {{size_text: input_bytes}} AS input_text,
    {{size_text: coalesce(shuffle_read_bytes, 0)}} || '/' || {{size_text: coalesce(shuffle_write_bytes, 0)}}
        AS shuffle_text
FROM {{current_tasks}}
QUALIFY row_no <= 20
