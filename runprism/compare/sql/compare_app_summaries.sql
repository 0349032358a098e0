WITH counts AS (
    SELECT app_id, attempt_id, sum(row_count) FILTER (entity = 'jobs') AS jobs,
        sum(row_count) FILTER (entity = 'stages') AS stages, sum(row_count) FILTER (entity = 'sql') AS executions
    FROM {{status_counts}} GROUP BY ALL
), task_sums AS (
    SELECT app_id, attempt_id, sum(num_tasks) AS tasks FROM {{current_jobs}} GROUP BY ALL
), own AS (
    SELECT request_id, side, count(property_key) AS own_settings
    FROM {{configured_sides}} LEFT JOIN {{property_delta}} USING (request_id, side) GROUP BY ALL
)
SELECT request_id, side, app_id, attempt_id IS NOT NULL AS found, app_name, duration AS duration_ms,
    if(found, coalesce(jobs, 0), NULL)::BIGINT AS job_count,
    if(found, coalesce(stages, 0), NULL)::BIGINT AS stage_count,
    if(found, coalesce(tasks, 0), NULL)::BIGINT AS task_count,
    if(found, coalesce(executions, 0), NULL)::BIGINT AS sql_count, own_settings
FROM {{request_sides}}
LEFT JOIN counts USING (app_id, attempt_id)
LEFT JOIN task_sums USING (app_id, attempt_id)
LEFT JOIN own USING (request_id, side)
