SELECT t.*, seq, e, {{task_metric: 'Output Metrics/Bytes Written'}} AS output_bytes,
    {{task_metric: 'Memory Bytes Spilled'}} AS memory_spill_bytes,
    {{task_metric: 'Disk Bytes Spilled'}} AS disk_spill_bytes
FROM {{log_tasks}} t JOIN {{task_events}} USING (log_id, task_id)
WHERE t.status <> 'RUNNING'
