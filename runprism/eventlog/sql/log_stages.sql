WITH mentions AS (
    SELECT l.log_id, seq, event_type, closed, generate_subscripts(e -> '$."Stage Infos"[*]', 1) AS place,
        unnest(if(event_type = 'JobStart', e -> '$."Stage Infos"[*]', [e -> 'Stage Info'])) AS info
    FROM {{log_lines}} l LEFT JOIN {{job_events}} j ON j.log_id = l.log_id AND j.job_id = (e ->> 'Job ID')::BIGINT
    WHERE event_type IN ('StageSubmitted', 'StageCompleted') OR (event_type = 'JobStart' AND job_id IS NOT NULL)
), attempts AS (
    SELECT log_id, (info ->> 'Stage ID')::BIGINT AS stage_id, (info ->> 'Stage Attempt ID')::BIGINT AS stage_attempt_id,
        arg_max(info, seq) FILTER (event_type = 'StageCompleted') AS completed,
        arg_max(info, seq) FILTER (event_type = 'StageSubmitted') AS submitted,
        arg_max(info, (seq, place)) AS listed, bool_and(closed IS NOT NULL) AS jobs_ended
    FROM mentions WHERE stage_id + stage_attempt_id IS NOT NULL GROUP BY ALL
)
SELECT log_id, stage_id, stage_attempt_id, info ->> 'Stage Name' AS stage_name,
    CASE WHEN (completed ->> 'Failure Reason') IS NOT NULL THEN 'FAILED' WHEN completed IS NOT NULL THEN 'COMPLETE'
         WHEN submitted IS NOT NULL THEN 'ACTIVE' WHEN jobs_ended THEN 'SKIPPED' ELSE 'PENDING' END AS status,
    (info ->> 'Number of Tasks')::BIGINT AS num_tasks,
    epoch_ms((info ->> 'Submission Time')::BIGINT) AS submission_time,
    epoch_ms((info ->> 'Completion Time')::BIGINT) AS completion_time,
    count(*) FILTER (t.status = 'SUCCESS') AS complete_tasks, count(*) FILTER (t.status = 'KILLED') AS killed_tasks,
    count(*) FILTER (t.status = 'FAILED') AS failed_tasks,
    coalesce(sum(run_ms), 0)::BIGINT AS run_ms, coalesce(sum(gc_ms), 0)::BIGINT AS gc_ms,
    coalesce(sum(input_bytes), 0)::BIGINT AS input_bytes, coalesce(sum(output_bytes), 0)::BIGINT AS output_bytes,
    coalesce(sum(shuffle_read_bytes), 0)::BIGINT AS shuffle_read_bytes,
    coalesce(sum(shuffle_write_bytes), 0)::BIGINT AS shuffle_write_bytes,
    coalesce(sum(memory_spill_bytes), 0)::BIGINT AS memory_spill_bytes,
    coalesce(sum(disk_spill_bytes), 0)::BIGINT AS disk_spill_bytes
FROM (SELECT *, coalesce(completed, submitted, listed) AS info FROM attempts)
LEFT JOIN {{task_ends}} t USING (log_id, stage_id, stage_attempt_id)
GROUP BY ALL
