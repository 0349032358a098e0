WITH started AS (
    SELECT *, coalesce(list_sort(list_distinct((opening -> 'Stage IDs')::BIGINT[])), []) AS stage_ids
        FROM {{job_events}}
), infos AS (
    SELECT log_id, job_id, sum((info ->> 'Number of Tasks')::BIGINT) AS num_tasks,
        first(info ->> 'Stage Name' ORDER BY stage_id DESC, place) FILTER (stage_id IS NOT NULL) AS job_name
    FROM {{job_stage_infos}} GROUP BY ALL
), submitted AS (
    SELECT * FROM {{stage_events}} WHERE event_type = 'StageSubmitted'
)
SELECT log_id, job_id,
    CASE WHEN closed IS NULL THEN 'RUNNING' WHEN (closing ->> '/Job Result/Result') = 'JobSucceeded' THEN 'SUCCEEDED'
         ELSE 'FAILED' END AS status,
    job_name,
    try_cast(regexp_extract(opening ->> '/Properties/spark.sql.execution.id', '^-?[0-9]+$') AS BIGINT) AS execution_id,
    epoch_ms((opening ->> 'Submission Time')::BIGINT) AS submission_time,
    epoch_ms((closing ->> 'Completion Time')::BIGINT) AS completion_time, stage_ids,
    coalesce(num_tasks, 0)::BIGINT AS num_tasks,
    (SELECT count(*) FROM {{task_ends}} t
     WHERE t.log_id = j.log_id AND t.status = 'SUCCESS' AND t.seq > opened AND list_contains(stage_ids, t.stage_id))
        AS completed_tasks,
    if(closed IS NULL, 0, len(stage_ids) - (
        SELECT count(DISTINCT stage_id) FROM submitted s
        WHERE s.log_id = j.log_id AND s.seq BETWEEN opened AND closed AND list_contains(stage_ids, s.stage_id)))
        AS skipped_stages
FROM started j LEFT JOIN infos USING (log_id, job_id)
