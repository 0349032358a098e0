SELECT app_id, attempt_id, executor_id, total_gc_time AS gc_ms, total_duration AS duration_ms,
    gc_ms / duration_ms AS gc_ratio, if(gc_ratio > 0.2, 'severe', 'concern') AS level
FROM {{current_executors}}
WHERE total_duration > 0 AND gc_ratio > 0.1
