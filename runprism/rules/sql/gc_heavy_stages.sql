SELECT app_id, attempt_id, stage_id, stage_attempt_id, jvm_gc_time / executor_run_time AS gc_ratio,
    if(gc_ratio > 0.2, 'severe', 'concern') AS level,
    sorted[{{quantile_place: 0.5}}] AS gc_p50_ms, sorted[{{quantile_place: 0.95}}] AS gc_p95_ms
FROM {{current_stages}}
LEFT JOIN (
    SELECT app_id, attempt_id, stage_id, stage_attempt_id, list(gc_time ORDER BY gc_time) AS sorted
    FROM {{current_tasks}} WHERE status = 'SUCCESS' AND gc_time IS NOT NULL GROUP BY ALL
) USING (app_id, attempt_id, stage_id, stage_attempt_id)
WHERE executor_run_time > 0 AND gc_ratio > 0.1
