SELECT * FROM (SELECT * REPLACE (coalesce(attempt_id, '') AS attempt_id) FROM environments)
QUALIFY row_number() OVER (PARTITION BY app_id, attempt_id ORDER BY fetched_at DESC) = 1
