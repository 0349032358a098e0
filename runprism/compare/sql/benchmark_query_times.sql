WITH iterations AS (
    SELECT *, status = 'COMPLETED' AND duration > 0 AS succeeded,
        lower([word FOR word IN regexp_extract_all(description, '[A-Za-z0-9_]+')
               IF regexp_full_match(lower(word), 'q[0-9][0-9]?[ab]?')][1]) AS query_name
    FROM {{current_executions}}
)
SELECT app_id, attempt_id, query_name, count(*) AS iteration_count, count(*) FILTER (succeeded) AS success_count,
    min(execution_id) FILTER (succeeded) AS first_execution_id,
    arg_min(duration, execution_id) FILTER (succeeded) AS first_ms,
    first(execution_id ORDER BY duration, execution_id) FILTER (succeeded) AS fastest_execution_id,
    min(duration) FILTER (succeeded) AS fastest_ms
FROM iterations
WHERE query_name IS NOT NULL
GROUP BY ALL
