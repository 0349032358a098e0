SELECT app_id, attempt_id, stage_id, stage_attempt_id, left(coalesce(stage_name, ''), 35) AS title,
    {{status_label: status}} AS status_label,
    coalesce(num_complete_tasks, 0) || '/' || coalesce(num_tasks, 0) AS tasks_text,
    {{size_text: input_bytes}} AS input_text, {{size_text: output_bytes}} AS output_text,
    {{size_text: shuffle_read_bytes}} || '/' || {{size_text: shuffle_write_bytes}} AS shuffle_text,
    {{size_text: disk_bytes_spilled}} AS disk_spill_text, {{duration_text: executor_run_time}} AS run_time_text
FROM {{current_stages}}
