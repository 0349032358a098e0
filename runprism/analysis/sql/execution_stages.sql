SELECT e.execution_id, s.*,
    s.status = 'COMPLETE' AND row_number() OVER (
        PARTITION BY app_id, attempt_id, execution_id, s.status
        ORDER BY coalesce(executor_run_time, 0) DESC, stage_id, stage_attempt_id) = 1 AS is_slowest
FROM (
    SELECT DISTINCT app_id, attempt_id, execution_id, stage_id
    FROM {{sql_jobs}} JOIN {{job_stages}} USING (app_id, attempt_id, job_id)
) e
JOIN {{current_stages}} s USING (app_id, attempt_id, stage_id)
