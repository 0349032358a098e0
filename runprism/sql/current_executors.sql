SELECT * FROM (SELECT * REPLACE (coalesce(attempt_id, '') AS attempt_id) FROM executors)
QUALIFY row_number() OVER (PARTITION BY app_id, attempt_id, executor_id ORDER BY fetched_at DESC) = 1
