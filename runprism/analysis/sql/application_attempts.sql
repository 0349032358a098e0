SELECT app_id, app_name, status, coalesce(attempts, []) AS attempts
FROM {{latest_attempts}}
LEFT JOIN (
    SELECT app_id,
        list(struct_pack(attempt_id, start_time, end_time, last_updated, duration, spark_user, completed,
                         app_spark_version, start_time_epoch, end_time_epoch, last_updated_epoch, log_source_name)
             ORDER BY list_position) AS attempts
    FROM {{current_attempts}} GROUP BY app_id
) USING (app_id)
