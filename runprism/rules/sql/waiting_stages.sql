SELECT app_id, attempt_id, stage_id, stage_attempt_id, fetch_wait_ms, run_ms, fetch_wait_ms / run_ms AS wait_ratio
FROM {{time_breakdown}}
WHERE run_ms > 0 AND wait_ratio > 0.1
