WITH largest AS (
    SELECT app_id, attempt_id, max(shuffle_read_bytes) AS largest_bytes
    FROM {{current_stages}} WHERE status = 'COMPLETE' GROUP BY ALL
), proposals(app_id, attempt_id, rule_name, property_key, suggested_value) AS (
    SELECT app_id, attempt_id, 'rule_serializer', 'spark.serializer', 'org.apache.spark.serializer.KryoSerializer'
    FROM {{java_serializer_runs}}
    UNION ALL
    SELECT app_id, attempt_id, 'rule_executor_memory', 'spark.executor.memory',
        ceil(suggested_bytes / 1048576)::BIGINT || 'm'
    FROM {{rule_executor_memory}}
    UNION ALL
    SELECT app_id, attempt_id, 'rule_shuffle_partitions', 'spark.sql.shuffle.partitions',
        ceil(largest_bytes / 134217728)::BIGINT::VARCHAR
    FROM {{mispartitioned_stages}} JOIN largest USING (app_id, attempt_id)
    UNION ALL
    SELECT app_id, attempt_id, 'rule_stragglers', 'spark.speculation', 'true' FROM {{rule_stragglers}}
    UNION ALL
    SELECT app_id, attempt_id, 'rule_task_skew', 'spark.sql.adaptive.skewJoin.enabled', 'true' FROM {{skewed_stages}}
    UNION ALL
    SELECT app_id, attempt_id, 'rule_shuffle_heavy', 'spark.sql.adaptive.coalescePartitions.enabled', 'true'
    FROM {{shuffle_heavy_stages}}
    UNION ALL
    SELECT app_id, attempt_id, 'rule_aqe_opportunity', 'spark.sql.adaptive.enabled', 'true'
    FROM {{adaptive_opportunities}}
)
SELECT app_id, property_key, attempt_id, settings[property_key] AS current_value, suggested_value, rule_name,
    count(*) AS finding_count
FROM proposals JOIN {{run_settings}} USING (app_id, attempt_id) SEMI JOIN {{latest_attempts}} USING (app_id, attempt_id)
WHERE CASE rule_name
    WHEN 'rule_serializer' THEN false
    WHEN 'rule_executor_memory' THEN {{memory_bytes: coalesce(current_value, '1g')}} = {{memory_bytes: suggested_value}}
    WHEN 'rule_shuffle_partitions' THEN {{setting_number: coalesce(current_value, '200')}}::VARCHAR = suggested_value
    ELSE lower(trim(coalesce(current_value, (rule_name <> 'rule_stragglers')::VARCHAR))) = 'true' END IS NOT TRUE
GROUP BY ALL
