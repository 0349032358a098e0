SELECT log_id, task_id, stage_id, stage_attempt_id, e ->> '/Task Info/Executor ID' AS executor_id,
    e ->> '/Task Info/Host' AS host, epoch_ms(launched) AS launch_time, status,
    CASE WHEN status <> 'RUNNING' THEN finished - launched END AS duration_ms,
    {{task_metric: 'Executor Run Time'}} AS run_ms, {{task_metric: 'JVM GC Time'}} AS gc_ms,
    {{task_metric: 'Input Metrics/Bytes Read'}} AS input_bytes,
    {{task_metric: 'Shuffle Read Metrics/Local Bytes Read'}} + {{task_metric: 'Shuffle Read Metrics/Remote Bytes Read'}}
        AS shuffle_read_bytes,
    {{task_metric: 'Shuffle Write Metrics/Shuffle Bytes Written'}} AS shuffle_write_bytes,
    CASE WHEN duration_ms + run_ms IS NOT NULL THEN greatest(0, duration_ms - run_ms
        - {{task_metric: 'Executor Deserialize Time'}} - {{task_metric: 'Result Serialization Time'}}
        - if(fetching > 0, finished - fetching, 0)) END AS scheduler_delay_ms
FROM (
    SELECT *, (e ->> '/Task Info/Launch Time')::BIGINT AS launched,
        (e ->> '/Task Info/Finish Time')::BIGINT AS finished,
        (e ->> '/Task Info/Getting Result Time')::BIGINT AS fetching
    FROM {{task_events}}
)
