SELECT log_id, (e ->> 'Job ID')::BIGINT AS job_id,
    arg_max(e, seq) FILTER (event_type = 'JobStart') AS opening, max(seq) FILTER (event_type = 'JobStart') AS opened,
    arg_max(e, seq) FILTER (event_type = 'JobEnd') AS closing, max(seq) FILTER (event_type = 'JobEnd') AS closed
FROM {{log_lines}}
WHERE event_type IN ('JobStart', 'JobEnd') AND job_id IS NOT NULL
GROUP BY ALL
HAVING opened IS NOT NULL
