SELECT request_id, query_name, side, stage_id, stage_attempt_id, executor_run_time AS run_ms, jvm_gc_time AS gc_ms,
    shuffle_read_bytes, shuffle_write_bytes, skew_ratio
FROM {{regressed_executions}}
JOIN {{execution_stages}} USING (app_id, attempt_id, execution_id)
LEFT JOIN {{stage_durations}} USING (app_id, attempt_id, stage_id, stage_attempt_id)
WHERE is_slowest
