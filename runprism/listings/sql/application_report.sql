SELECT app_id, coalesce(left(app_name, 40), '') AS app_name, {{status_label: status}} AS status_label,
    if(start_time_epoch > 0, strftime(epoch_ms(start_time_epoch), '%Y-%m-%d %H:%M:%S UTC'), 'N/A') AS started,
    if(end_time_epoch > 0, strftime(epoch_ms(end_time_epoch), '%Y-%m-%d %H:%M:%S UTC'), 'N/A') AS ended,
    {{duration_text: duration}} AS duration_text, coalesce(spark_user, '') AS spark_user,
    coalesce(app_spark_version, '') AS spark_version,
    (SELECT count(*) FROM {{current_attempts}} a WHERE a.app_id = l.app_id) AS attempt_count
FROM {{latest_attempts}} l
