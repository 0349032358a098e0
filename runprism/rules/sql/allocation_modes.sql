SELECT app_id, attempt_id,
    lower(trim(coalesce(settings['spark.dynamicAllocation.enabled'], ''))) = 'true' AS dynamic_allocation
FROM {{run_settings}}
