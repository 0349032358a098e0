WITH metrics AS (
    SELECT app_id, attempt_id, stage_id, stage_attempt_id, duration, scheduler_delay,
        task_metrics.executor_deserialize_time, task_metrics.executor_run_time, task_metrics.jvm_gc_time,
        task_metrics.result_size, task_metrics.peak_execution_memory, task_metrics.memory_bytes_spilled,
        task_metrics.disk_bytes_spilled,
        input_bytes, task_metrics.input_metrics.records_read AS input_records,
        output_bytes, task_metrics.output_metrics.records_written AS output_records,
        shuffle_read_bytes, task_metrics.shuffle_read_metrics.records_read AS shuffle_read_records,
        shuffle_write_bytes, task_metrics.shuffle_write_metrics.records_written AS shuffle_write_records
    FROM {{current_tasks}} WHERE status = 'SUCCESS'
), lists AS (
    SELECT app_id, attempt_id, stage_id, stage_attempt_id, metric, list(amount ORDER BY amount) AS sorted
    FROM (UNPIVOT metrics ON COLUMNS(* EXCLUDE (app_id, attempt_id, stage_id, stage_attempt_id))
          INTO NAME metric VALUE amount)
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), len(sorted) AS value_count,
    sorted[{{quantile_place: 0.05}}] AS p5, sorted[{{quantile_place: 0.25}}] AS p25,
    sorted[{{quantile_place: 0.5}}] AS p50, sorted[{{quantile_place: 0.75}}] AS p75,
    sorted[{{quantile_place: 0.95}}] AS p95
FROM lists
