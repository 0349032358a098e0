SELECT *,
    task_metrics.executor_run_time AS run_time,
    task_metrics.jvm_gc_time AS gc_time,
    task_metrics.shuffle_read_metrics.fetch_wait_time AS wait_time,
    task_metrics.input_metrics.bytes_read AS input_bytes,
    task_metrics.output_metrics.bytes_written AS output_bytes,
    list_sum([task_metrics.shuffle_read_metrics.local_bytes_read,
              task_metrics.shuffle_read_metrics.remote_bytes_read])::BIGINT AS shuffle_read_bytes,
    task_metrics.shuffle_write_metrics.bytes_written AS shuffle_write_bytes
FROM (SELECT * REPLACE (coalesce(attempt_id, '') AS attempt_id) FROM tasks)
QUALIFY row_number() OVER (
    PARTITION BY app_id, attempt_id, stage_id, stage_attempt_id, task_id ORDER BY fetched_at DESC) = 1
