SELECT * EXCLUDE (sorted), len(sorted) AS task_count, sorted[{{quantile_place: 0.5}}] AS p50_ms,
    sorted[{{quantile_place: 0.95}}] AS p95_ms, sorted[-1] AS max_ms,
    CASE WHEN p50_ms > 0 THEN p95_ms / p50_ms END AS skew_ratio
FROM (
    SELECT app_id, attempt_id, stage_id, stage_attempt_id, list(duration ORDER BY duration) AS sorted
    FROM {{current_tasks}} WHERE status = 'SUCCESS' AND duration IS NOT NULL GROUP BY ALL
)
