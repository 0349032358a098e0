WITH nested AS (
    SELECT app_id, attempt_id, stage_id, stage_attempt_id,
        list(struct_pack(task_id, status, executor_id, duration) ORDER BY task_id) AS task_list,
        first(error_message ORDER BY task_id) FILTER (status = 'FAILED' AND error_message IS NOT NULL) AS first_error
    FROM {{current_tasks}} GROUP BY ALL
)
SELECT app_id, attempt_id, stage_id, stage_attempt_id, stage_name, num_tasks, coalesce(task_list, []) AS task_list,
    first_error, stage_attempt_id < max(stage_attempt_id) OVER (PARTITION BY app_id, attempt_id, stage_id) AS retried
FROM {{current_stages}} LEFT JOIN nested USING (app_id, attempt_id, stage_id, stage_attempt_id)
QUALIFY status = 'FAILED'
