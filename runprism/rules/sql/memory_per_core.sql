SELECT app_id, attempt_id, {{memory_bytes: coalesce(settings['spark.executor.memory'], '1g')}} AS memory_bytes,
    {{setting_number: settings['spark.executor.cores']}} AS cores,
    memory_bytes / nullif(cores, 0) / 2 ** 30 AS gb_per_core
FROM {{run_settings}}
