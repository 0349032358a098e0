SELECT app_id, attempt_id,
    coalesce(settings['spark.driver.memory'], 'N/A') AS driver_memory,
    coalesce(settings['spark.driver.cores'], 'N/A') AS driver_cores,
    coalesce(settings['spark.executor.memory'], 'N/A') AS executor_memory,
    coalesce(settings['spark.executor.cores'], 'N/A') AS executor_cores,
    coalesce(settings['spark.executor.instances'], 'N/A') AS executor_instances,
    coalesce(settings['spark.dynamicAllocation.enabled'], 'false') AS dynamic_allocation,
    coalesce(settings['spark.sql.shuffle.partitions'], '200') AS shuffle_partitions,
    coalesce(string_split(settings['spark.serializer'], '.')[-1], 'JavaSerializer') AS serializer,
    coalesce(runtime.java_version, 'N/A') AS java_version,
    replace(coalesce(runtime.scala_version, 'N/A'), 'version ', '') AS scala_version,
    coalesce(total_executors, 0) AS total_executors, coalesce(active_executors, 0) AS active_executors
FROM {{current_environments}}
JOIN {{run_settings}} USING (app_id, attempt_id)
LEFT JOIN {{executor_counts}} USING (app_id, attempt_id)
