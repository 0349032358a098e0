SELECT app_id, attempt_id, settings['spark.serializer'] IS NULL AS is_default
FROM {{run_settings}}
WHERE is_default OR '.' || settings['spark.serializer'] LIKE '%.JavaSerializer'
