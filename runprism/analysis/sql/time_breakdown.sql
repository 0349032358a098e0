SELECT *, greatest(run_ms - gc_ms - fetch_wait_ms, 0) AS other_ms,
    run_ms / nullif(sum(run_ms) OVER (PARTITION BY app_id, attempt_id), 0) AS run_share,
    row_number() OVER (PARTITION BY app_id, attempt_id ORDER BY run_ms DESC, stage_id, stage_attempt_id) AS row_no
FROM (
    SELECT app_id, attempt_id, stage_id, stage_attempt_id, sum(coalesce(run_time, 0))::BIGINT AS run_ms,
        sum(coalesce(gc_time, 0))::BIGINT AS gc_ms, sum(coalesce(wait_time, 0))::BIGINT AS fetch_wait_ms
    FROM {{current_tasks}} GROUP BY ALL
)
