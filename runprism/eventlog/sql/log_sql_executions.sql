SELECT log_id, execution_id,
    CASE WHEN closing IS NULL THEN 'RUNNING' WHEN (closing ->> 'errorMessage') <> '' THEN 'FAILED' ELSE 'COMPLETED' END
        AS status,
    opening ->> 'description' AS description, epoch_ms((opening ->> 'time')::BIGINT) AS submission_time,
    (closing ->> 'time')::BIGINT - (opening ->> 'time')::BIGINT AS duration_ms,
    nullif(closing ->> 'errorMessage', '') AS error_message, planned ->> 'physicalPlanDescription' AS plan_text,
    coalesce(list(job_id ORDER BY job_id) FILTER (j.status = 'RUNNING'), []) AS running_job_ids,
    coalesce(list(job_id ORDER BY job_id) FILTER (j.status = 'SUCCEEDED'), []) AS success_job_ids,
    coalesce(list(job_id ORDER BY job_id) FILTER (j.status = 'FAILED'), []) AS failed_job_ids
FROM {{execution_events}} LEFT JOIN {{log_jobs}} j USING (log_id, execution_id)
GROUP BY ALL
