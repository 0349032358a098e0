SELECT request_id, property_key, side, property_value
FROM {{configured_sides}} JOIN {{run_properties}} USING (app_id, attempt_id)
WHERE section = 'spark'
QUALIFY count(*) OVER (PARTITION BY request_id, property_key, property_value) = 1
