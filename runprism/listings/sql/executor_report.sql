SELECT app_id, attempt_id, executor_id, coalesce(host_port, '') AS host_port, if(is_active, '✓', '✗') AS active_mark,
    coalesce(total_cores, 0)::BIGINT AS cores,
    coalesce(completed_tasks, 0) || '/' || coalesce(total_tasks, 0) AS tasks_text,
    {{size_text: memory_used}} || '/' || {{size_text: max_memory}} AS memory_text,
    {{size_text: disk_used}} AS disk_text
FROM {{current_executors}}
