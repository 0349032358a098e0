SELECT app_id, attempt_id, stage_id, stage_attempt_id, num_tasks, shuffle_read_bytes / num_tasks AS mean_bytes,
    CASE WHEN mean_bytes > 256 * 1048576 THEN 'too_few'
         WHEN mean_bytes < 64 * 1048576 AND num_tasks > 1 THEN 'too_many' END
        AS level,
    ceil(shuffle_read_bytes / (128 * 1048576))::BIGINT AS suggested_partitions,
    CASE WHEN e.app_id IS NOT NULL
         THEN {{setting_number: coalesce(settings['spark.sql.shuffle.partitions'], '200')}} END
        AS configured_partitions
FROM {{current_stages}} LEFT JOIN {{run_settings}} e USING (app_id, attempt_id)
WHERE status = 'COMPLETE' AND shuffle_read_bytes > 0 AND num_tasks > 0 AND level IS NOT NULL
