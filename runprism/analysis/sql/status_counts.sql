SELECT app_id, attempt_id, entity, coalesce(status, 'UNKNOWN') AS status, count(*) AS row_count
FROM (
    SELECT app_id, attempt_id, 'jobs' AS entity, status FROM {{current_jobs}}
    UNION ALL SELECT app_id, attempt_id, 'stages', status FROM {{current_stages}}
    UNION ALL SELECT app_id, attempt_id, 'sql', status FROM {{current_executions}}
)
GROUP BY ALL
