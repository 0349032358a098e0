SELECT log_id, seq, event_type, e, (e ->> '/Stage Info/Stage ID')::BIGINT AS stage_id,
    (e ->> '/Stage Info/Stage Attempt ID')::BIGINT AS stage_attempt_id
FROM {{log_lines}}
WHERE event_type IN ('StageSubmitted', 'StageCompleted') AND stage_id IS NOT NULL AND stage_attempt_id IS NOT NULL
