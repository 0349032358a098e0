WITH logs AS (
    SELECT log_id, if(bool_or(event_type = 'ApplicationEnd'), 'COMPLETED', 'RUNNING') AS status,
        count(event_type) AS event_count, count(*) - count(event_type) AS rejected_count
    FROM {{log_lines}} GROUP BY log_id
), states AS (
    SELECT log_id, 'job ' || status AS state FROM {{log_jobs}}
    UNION ALL SELECT log_id, 'task ' || status FROM {{task_events}}
)
SELECT log_id, app_id, attempt_id, status, event_count, rejected_count,
    count(*) FILTER (state = 'job RUNNING') AS running_jobs,
    count(*) FILTER (state = 'job SUCCEEDED') AS succeeded_jobs,
    count(*) FILTER (state = 'job FAILED') AS failed_jobs, count(*) FILTER (state = 'task RUNNING') AS active_tasks,
    count(*) FILTER (state = 'task SUCCESS') AS done_tasks, count(*) FILTER (state = 'task FAILED') AS failed_tasks,
    count(*) FILTER (state = 'task KILLED') AS killed_tasks
FROM logs LEFT JOIN {{log_attempts}} USING (log_id) LEFT JOIN states USING (log_id)
GROUP BY ALL
