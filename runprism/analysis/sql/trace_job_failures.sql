WITH failed_jobs AS (
    FROM {{current_jobs}} WHERE status = 'FAILED'
), their_stages AS (
    SELECT app_id, attempt_id, job_id, stage_id, stage_attempt_id
    FROM failed_jobs JOIN {{current_stages}} s USING (app_id, attempt_id)
    WHERE s.status = 'FAILED' AND list_contains(stage_ids, stage_id)
), their_tasks AS (
    FROM their_stages JOIN {{current_tasks}} USING (app_id, attempt_id, stage_id, stage_attempt_id)
    WHERE status = 'FAILED'
), last_errors AS (
    SELECT *, regexp_extract(error_message, '^[A-Za-z0-9._$]*') AS error_kind
    FROM their_tasks WHERE error_message IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY app_id, attempt_id, job_id ORDER BY task_id DESC, stage_id DESC, stage_attempt_id DESC) = 1
)
SELECT app_id, attempt_id, job_id,
    (SELECT coalesce(list(execution_id ORDER BY execution_id), []) FROM {{current_executions}} x
     WHERE (x.app_id, x.attempt_id) = (j.app_id, j.attempt_id)
        AND list_contains(list_concat(running_job_ids, success_job_ids, failed_job_ids), j.job_id)) AS execution_ids,
    (SELECT count(*) FROM their_stages x WHERE (x.app_id, x.attempt_id, x.job_id) = (j.app_id, j.attempt_id, j.job_id))
        AS failed_stages,
    (SELECT count(*) FROM their_tasks x WHERE (x.app_id, x.attempt_id, x.job_id) = (j.app_id, j.attempt_id, j.job_id))
        AS failed_tasks,
    stage_id, stage_attempt_id, task_id, executor_id, host, error_message, error_kind,
    nullif(count(error_kind) OVER (PARTITION BY error_kind), 0) AS same_kind_jobs
FROM failed_jobs j LEFT JOIN last_errors USING (app_id, attempt_id, job_id)
