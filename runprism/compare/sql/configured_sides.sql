SELECT * FROM {{request_sides}} JOIN {{run_settings}} USING (app_id, attempt_id)
QUALIFY count(*) OVER (PARTITION BY request_id) = 2
