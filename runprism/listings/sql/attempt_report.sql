SELECT app_id, attempt_id, list_position, if(completed = false, '▶ RUNNING', '✓ COMPLETED') AS status_label,
    {{short_time: start_time}} AS started, {{short_time: end_time}} AS ended, {{short_time: last_updated}} AS updated,
    {{duration_text: duration}} AS duration_text, coalesce(app_spark_version, '') AS spark_version,
    coalesce(spark_user, '') AS spark_user, coalesce(log_source_name, '') AS log_source
FROM {{current_attempts}}
