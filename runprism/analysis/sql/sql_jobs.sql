SELECT app_id, attempt_id, execution_id, job_id, job_name, status AS job_status, num_tasks, num_completed_tasks
FROM {{sql_job_ids}} JOIN {{current_jobs}} USING (app_id, attempt_id)
WHERE list_contains(job_ids, job_id)
