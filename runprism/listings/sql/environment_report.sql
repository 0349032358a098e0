SELECT app_id, attempt_id, section, property_key,
    if(section = 'spark', left(property_value, 80), property_value) AS value_text
FROM {{run_properties}}
WHERE section IN ('runtime', 'spark')
