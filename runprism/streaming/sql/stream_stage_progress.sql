SELECT log_id, stage_id, stage_attempt_id, count(*) FILTER (status = 'RUNNING') AS active_tasks,
    count(*) FILTER (status = 'SUCCESS') AS done_tasks, count(*) FILTER (status = 'FAILED') AS failed_tasks,
    count(*) FILTER (status = 'KILLED') AS killed_tasks
FROM {{task_events}}
GROUP BY ALL
