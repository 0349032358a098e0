-- One row per run with a known environment, with the map `settings` of its Spark properties.
SELECT app_id, attempt_id,
    map_from_entries(list((property_key, property_value)) FILTER (section = 'spark')) AS settings
FROM {{run_properties}}
GROUP BY ALL
