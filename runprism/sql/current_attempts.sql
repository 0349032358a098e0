WITH listed AS (
    SELECT app_id, app_name, unnest(attempts) AS attempt, generate_subscripts(attempts, 1) AS place
    FROM {{current_applications}}
), distinct_attempts AS (
    SELECT app_id, app_name, place, unnest(attempt) FROM listed WHERE attempt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, coalesce(attempt.attempt_id, '') ORDER BY place) = 1
)
SELECT * EXCLUDE (place) REPLACE (coalesce(attempt_id, '') AS attempt_id),
    row_number() OVER (PARTITION BY app_id ORDER BY place) AS list_position
FROM distinct_attempts
