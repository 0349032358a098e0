WITH job_counts AS (
    SELECT app_id, attempt_id, execution_id, count(*) AS job_count FROM {{sql_jobs}} GROUP BY ALL
), sums AS (
    SELECT app_id, attempt_id, execution_id, count(*) AS stage_count, sum(executor_run_time) AS run_ms,
        sum(jvm_gc_time) AS gc_ms,
        sum(coalesce(shuffle_read_bytes, 0) + coalesce(shuffle_write_bytes, 0)) AS shuffle_bytes,
        sum(disk_bytes_spilled) AS disk_spill_bytes,
        max(stage_id) FILTER (is_slowest) AS stage_id, max(stage_attempt_id) FILTER (is_slowest) AS stage_attempt_id
    FROM {{execution_stages}} GROUP BY ALL
)
SELECT app_id, attempt_id, execution_id, coalesce(job_count, 0) AS job_count, coalesce(stage_count, 0) AS stage_count,
    coalesce(run_ms, 0)::BIGINT AS run_ms, coalesce(gc_ms, 0)::BIGINT AS gc_ms,
    coalesce(shuffle_bytes, 0)::BIGINT AS shuffle_bytes, coalesce(disk_spill_bytes, 0)::BIGINT AS disk_spill_bytes,
    stage_id AS slowest_stage_id, stage_attempt_id AS slowest_stage_attempt_id, p50_ms, p95_ms, max_ms
FROM {{current_executions}}
LEFT JOIN job_counts USING (app_id, attempt_id, execution_id)
LEFT JOIN sums USING (app_id, attempt_id, execution_id)
LEFT JOIN {{stage_durations}} USING (app_id, attempt_id, stage_id, stage_attempt_id)
