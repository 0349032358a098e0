SELECT request_id, b.query_name, b.execution_id AS baseline_execution_id, c.execution_id AS candidate_execution_id,
    b.ms AS baseline_ms, c.ms AS candidate_ms, b.ms / c.ms AS speedup,
    CASE WHEN c.ms / b.ms > 1 THEN c.ms / b.ms END AS regression, (c.ms - b.ms) / 1000 AS delta_seconds,
    CASE WHEN speedup > 1.05 THEN 'IMPROVED' WHEN speedup < 0.95 THEN 'REGRESSED' ELSE 'NEUTRAL' END AS status,
    row_number() OVER (PARTITION BY request_id ORDER BY delta_seconds DESC, b.query_name) AS row_no
FROM comparison_requests
JOIN {{latest_query_times}} b ON b.app_id = baseline_app_id
JOIN {{latest_query_times}} c ON c.app_id = candidate_app_id AND c.query_name = b.query_name
