SELECT *, (info ->> 'Stage ID')::BIGINT AS stage_id
FROM (
    SELECT log_id, job_id, opened, unnest(opening -> '$."Stage Infos"[*]') AS info,
        generate_subscripts(opening -> '$."Stage Infos"[*]', 1) AS place
    FROM {{job_events}}
)
