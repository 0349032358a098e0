SELECT app_id, attempt_id, role, peak_bytes,
    {{memory_bytes: coalesce(settings['spark.' || role || '.memory'], '1g')}} AS memory_bytes,
    peak_bytes / nullif(memory_bytes, 0) AS usage_ratio
FROM (
    SELECT app_id, attempt_id, if(executor_id = 'driver', 'driver', 'executor') AS role,
        max(peak_memory_metrics.jvm_heap_memory) AS peak_bytes
    FROM {{current_executors}} WHERE peak_memory_metrics.jvm_heap_memory > 0 GROUP BY ALL
)
JOIN {{run_settings}} USING (app_id, attempt_id)
