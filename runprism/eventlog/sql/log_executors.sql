WITH lives AS (
    SELECT log_id, coalesce(e ->> 'Executor ID', e ->> '/Block Manager ID/Executor ID') AS executor_id,
        arg_min(e, seq) FILTER (event_type LIKE '%Added') AS added,
        arg_max(e, seq) FILTER (event_type = 'ExecutorAdded') AS executor,
        arg_max(e, seq) FILTER (event_type = 'BlockManagerAdded') AS manager,
        arg_max(e, seq) FILTER (event_type = 'ExecutorRemoved') AS removed,
        max((e ->> '/Executor Metrics/JVMHeapMemory')::BIGINT) AS stage_heap
    FROM {{log_lines}}
    WHERE event_type IN ('ExecutorAdded', 'BlockManagerAdded', 'ExecutorRemoved', 'StageExecutorMetrics')
    GROUP BY ALL
)
SELECT log_id, executor_id, coalesce(added ->> '/Executor Info/Host', added ->> '/Block Manager ID/Host') AS host,
    epoch_ms((added ->> 'Timestamp')::BIGINT) AS add_time, epoch_ms((removed ->> 'Timestamp')::BIGINT) AS remove_time,
    removed IS NULL AS is_active, coalesce((executor ->> '/Executor Info/Total Cores')::BIGINT, 0) AS total_cores,
    (manager ->> 'Maximum Memory')::BIGINT AS max_memory,
    count(*) FILTER (status = 'SUCCESS') AS completed_tasks, count(*) FILTER (status = 'FAILED') AS failed_tasks,
    coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms, coalesce(sum(gc_ms), 0)::BIGINT AS total_gc_ms,
    nullif(max(greatest(0, stage_heap, (e ->> '/Task Executor Metrics/JVMHeapMemory')::BIGINT)), 0) AS peak_heap_bytes
FROM lives LEFT JOIN {{task_ends}} USING (log_id, executor_id)
WHERE added IS NOT NULL AND executor_id IS NOT NULL
GROUP BY ALL
