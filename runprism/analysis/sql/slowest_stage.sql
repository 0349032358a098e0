SELECT app_id, attempt_id, stage_id, stage_attempt_id, coalesce(left(stage_name, 80), 'N/A') AS stage_name,
    coalesce(executor_run_time, 0) / 1000 AS executor_seconds,
    coalesce(num_complete_tasks, 0)::BIGINT AS complete_tasks,
    coalesce(input_bytes, 0) / 1048576 AS input_mb,
    coalesce(shuffle_read_bytes, 0) / 1048576 AS shuffle_read_mb,
    coalesce(shuffle_write_bytes, 0) / 1048576 AS shuffle_write_mb
FROM {{current_stages}}
WHERE status = 'COMPLETE'
QUALIFY row_number() OVER (
    PARTITION BY app_id, attempt_id ORDER BY coalesce(executor_run_time, 0) DESC, stage_id, stage_attempt_id) = 1
