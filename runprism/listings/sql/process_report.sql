SELECT app_id, attempt_id, coalesce(nullif(document ->> 'processId', ''), document ->> 'id', '') AS process_id,
    coalesce(document ->> 'hostPort', document ->> 'host', '') AS host,
    if((document ->> 'isActive') = 'true', '✓', '✗') AS active_mark,
    coalesce((document ->> 'totalCores')::BIGINT, 0) AS cores,
    coalesce(json_keys(document, '$.processLogs'), []) AS log_names
FROM {{response_documents}}
WHERE resource = 'allmiscellaneousprocess'
QUALIFY row_number() OVER (PARTITION BY app_id, attempt_id, process_id ORDER BY age, place) = 1
