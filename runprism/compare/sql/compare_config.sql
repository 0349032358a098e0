SELECT request_id, property_key, max(property_value) FILTER (side = 'baseline') AS baseline_value,
    max(property_value) FILTER (side = 'candidate') AS candidate_value,
    CASE WHEN baseline_value IS NULL THEN 'added' WHEN candidate_value IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    property_key IN ('spark.executor.memory', 'spark.executor.cores', 'spark.executor.instances',
                     'spark.sql.shuffle.partitions', 'spark.sql.autoBroadcastJoinThreshold', 'spark.serializer',
                     'spark.plugins')
        OR property_key LIKE 'spark.sql.adaptive.%' OR property_key LIKE 'spark.gluten.%' AS relevant
FROM {{configured_sides}} JOIN {{run_properties}} USING (app_id, attempt_id)
WHERE section = 'spark'
GROUP BY request_id, property_key
HAVING baseline_value IS DISTINCT FROM candidate_value
