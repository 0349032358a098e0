WITH stages AS (
    SELECT log_id, stage_id, stage_attempt_id,
        list(duration_ms ORDER BY duration_ms) FILTER (status = 'SUCCESS' AND duration_ms IS NOT NULL) AS sorted,
        sum(gc_ms) AS gc, sum(run_ms) AS run, sum(memory_spill_bytes) AS in_memory, sum(disk_spill_bytes) AS on_disk
    FROM {{task_ends}} GROUP BY ALL
), problems AS (
    SELECT *, 'skew' AS problem, sorted[{{quantile_place: 0.95}}] / sorted[{{quantile_place: 0.5}}] AS m,
        m > 10 AS severe
    FROM stages WHERE sorted[{{quantile_place: 0.5}}] > 0 AND m > 3
    UNION ALL SELECT *, 'gc', gc / run AS m, m > 0.2 FROM stages WHERE run > 0 AND m > 0.1
    UNION ALL SELECT *, 'spill', in_memory + on_disk AS m, on_disk > 0 FROM stages WHERE m > 0
)
SELECT log_id, stage_id, stage_attempt_id, problem, app_id, attempt_id, m AS measure, severe
FROM problems JOIN {{log_attempts}} USING (log_id)
