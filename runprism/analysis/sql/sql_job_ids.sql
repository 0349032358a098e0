SELECT app_id, attempt_id, execution_id,
    coalesce(list_sort(list_distinct(list_concat(success_job_ids, failed_job_ids, running_job_ids))), []) AS job_ids
FROM {{current_executions}}
