SELECT app_id, attempt_id, job_id, left(coalesce(nullif(job_name, ''), description, ''), 50) AS title,
    {{status_label: status}} AS status_label,
    coalesce(num_completed_stages, 0) || '/'
        || list_sum([0, num_completed_stages, num_active_stages, num_failed_stages, num_skipped_stages]) AS stages_text,
    coalesce(num_completed_tasks, 0) || '/' || coalesce(num_tasks, 0) AS tasks_text,
    array_to_string([coalesce(n, 0) FOR n IN [num_active_tasks, num_completed_tasks, num_failed_tasks,
        num_killed_tasks]],
                    '/') AS task_states,
    {{short_time: submission_time}} AS submitted, {{short_time: completion_time}} AS completed,
    coalesce(array_to_string(stage_ids, ', '), '') AS stage_list
FROM {{current_jobs}}
