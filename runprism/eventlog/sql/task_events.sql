-- The event that describes each task: its end, else its first start.
SELECT log_id, seq, e, (e ->> '/Task Info/Task ID')::BIGINT AS task_id, (e ->> 'Stage ID')::BIGINT AS stage_id,
    (e ->> 'Stage Attempt ID')::BIGINT AS stage_attempt_id,
    CASE WHEN event_type = 'TaskStart' THEN 'RUNNING' WHEN (e ->> '/Task End Reason/Reason') = 'Success' THEN 'SUCCESS'
         WHEN (e ->> '/Task End Reason/Reason') = 'TaskKilled' THEN 'KILLED' ELSE 'FAILED' END AS status
FROM {{log_lines}}
WHERE event_type IN ('TaskStart', 'TaskEnd') AND (e ->> '/Task End Reason/Reason') IS DISTINCT FROM 'Resubmitted'
    AND task_id + stage_id + stage_attempt_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY log_id, task_id ORDER BY event_type = 'TaskStart', seq) = 1
