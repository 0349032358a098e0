SELECT app_id, attempt_id, query_name, first_execution_id AS execution_id, first_ms AS ms
FROM {{benchmark_query_times}} JOIN {{latest_attempts}} USING (app_id, attempt_id)
WHERE success_count > 0
