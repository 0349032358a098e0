WITH measured AS (
    SELECT *, coalesce(input_bytes, 0) + coalesce(shuffle_read_bytes, 0) AS bytes
    FROM {{current_tasks}} WHERE status = 'SUCCESS' AND duration IS NOT NULL
), medians AS (
    SELECT app_id, attempt_id, stage_id, stage_attempt_id,
        list(duration ORDER BY duration)[count(*) // 2 + 1] AS median_ms,
        list(bytes ORDER BY bytes)[count(*) // 2 + 1] AS median_bytes
    FROM measured GROUP BY ALL
)
SELECT app_id, attempt_id, stage_id, stage_attempt_id, task_id, executor_id, host, duration AS duration_ms, median_ms,
    duration / median_ms AS slowdown, bytes > 3 * median_bytes AS more_input,
    5 * coalesce(gc_time, 0) > duration AS high_gc,
    nullif(count(host) OVER (PARTITION BY app_id, attempt_id, host), 0) AS host_stragglers,
    CASE WHEN more_input THEN 'data_skew' WHEN high_gc THEN 'gc' WHEN host_stragglers >= 2
        THEN 'host' ELSE 'unknown' END
        AS cause
FROM measured JOIN medians USING (app_id, attempt_id, stage_id, stage_attempt_id)
WHERE median_ms > 0 AND duration > 5 * median_ms
