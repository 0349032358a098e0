WITH polls AS (
    SELECT 'applications' AS table_name, app_id, [] AS ids, NULL AS status, fetched_at FROM applications
    UNION ALL SELECT 'jobs', app_id, [coalesce(attempt_id, ''), job_id::VARCHAR], status, fetched_at FROM jobs
    UNION ALL SELECT 'stages', app_id, [coalesce(attempt_id, ''), [stage_id, stage_attempt_id]::VARCHAR], status,
        fetched_at FROM stages
    UNION ALL SELECT 'tasks', app_id, [coalesce(attempt_id, ''), [stage_id, stage_attempt_id, task_id]::VARCHAR],
        status, fetched_at FROM tasks
    UNION ALL SELECT 'executors', app_id, [coalesce(attempt_id, ''), executor_id], NULL, fetched_at FROM executors
    UNION ALL SELECT 'sql_executions', app_id, [coalesce(attempt_id, ''), execution_id::VARCHAR], status, fetched_at
        FROM sql_executions
    UNION ALL SELECT 'environments', app_id, [coalesce(attempt_id, '')], NULL, fetched_at FROM environments
)
SELECT table_name, app_id, count(*) AS row_count, count(*) FILTER (status IN ('RUNNING', 'ACTIVE')) AS running_count,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (FROM polls QUALIFY row_number() OVER (PARTITION BY table_name, app_id, ids ORDER BY fetched_at DESC) = 1)
GROUP BY ALL
