SELECT * FROM applications
QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC) = 1
