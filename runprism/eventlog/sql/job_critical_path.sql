WITH RECURSIVE listed AS (
    SELECT log_id, job_id, opened, stage_id, (info -> 'Parent IDs')::BIGINT[] AS parents FROM {{job_stage_infos}}
    WHERE stage_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id, job_id, stage_id ORDER BY place) = 1
), completed AS (
    SELECT log_id, seq, stage_id,
        (e ->> '/Stage Info/Completion Time')::BIGINT - (e ->> '/Stage Info/Submission Time')::BIGINT AS ms
    FROM {{stage_events}} WHERE event_type = 'StageCompleted'
    QUALIFY row_number() OVER (PARTITION BY log_id, stage_id, stage_attempt_id ORDER BY seq DESC) = 1
), timed AS (
    SELECT log_id, job_id, stage_id, parents, coalesce(sum(ms) FILTER (ms > 0 AND seq > opened), 0)::BIGINT AS ms
    FROM listed LEFT JOIN completed USING (log_id, stage_id) GROUP BY ALL
), chains AS (
    SELECT log_id, job_id, stage_id, ms, 1::BIGINT AS links FROM timed
    UNION
    SELECT log_id, job_id, t.stage_id, c.ms + t.ms, links + 1
    FROM chains c JOIN timed t USING (log_id, job_id)
    WHERE c.stage_id < t.stage_id AND list_contains(t.parents, c.stage_id)
)
SELECT log_id, job_id, count(*) FILTER (links = 1) AS stage_count,
    (sum(ms) FILTER (links = 1))::BIGINT AS total_stage_ms,
    max(ms) AS critical_path_ms, max(links) AS chain_length
FROM chains
GROUP BY ALL
