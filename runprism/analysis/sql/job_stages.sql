SELECT app_id, attempt_id, job_id, stage_id, stage_attempt_id, stage_name, s.status AS stage_status, s.num_tasks,
    executor_run_time, input_bytes, shuffle_read_bytes, shuffle_write_bytes
FROM {{current_jobs}} j JOIN {{current_stages}} s USING (app_id, attempt_id)
WHERE list_contains(j.stage_ids, s.stage_id)
