SELECT * FROM (SELECT * REPLACE (coalesce(attempt_id, '') AS attempt_id) FROM stages)
QUALIFY row_number() OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt_id ORDER BY fetched_at DESC) = 1
