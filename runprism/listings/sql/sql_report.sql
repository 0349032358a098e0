SELECT app_id, attempt_id, execution_id,
    (row_number() OVER (PARTITION BY app_id, attempt_id ORDER BY execution_id) + 19) // 20 AS page_no,
    coalesce(status, '') AS status, coalesce(left(description, 50), '') AS title,
    {{duration_text: duration}} AS duration_text,
    array_to_string([coalesce(len(ids), 0) FOR ids IN [success_job_ids, failed_job_ids, running_job_ids]], '/')
        AS jobs_text,
    coalesce(nullif(array_to_string(failed_job_ids, ', '), ''), 'None') AS failed_jobs,
    coalesce(nullif(error_message, ''), 'None') AS error_text
FROM {{current_executions}}
