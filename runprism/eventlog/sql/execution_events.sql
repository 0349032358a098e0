SELECT log_id, (e ->> 'executionId')::BIGINT AS execution_id,
    arg_max(e, seq) FILTER (event_type = 'SQLExecutionStart') AS opening,
    arg_max(e, seq) FILTER (event_type = 'SQLAdaptiveExecutionUpdate') AS adapted,
    arg_max(e, seq) FILTER (event_type <> 'SQLExecutionEnd') AS planned,
    arg_max(e, seq) FILTER (event_type = 'SQLExecutionEnd') AS closing
FROM {{log_lines}}
WHERE event_type IN ('SQLExecutionStart', 'SQLAdaptiveExecutionUpdate', 'SQLExecutionEnd') AND execution_id IS NOT NULL
GROUP BY ALL
HAVING opening IS NOT NULL
