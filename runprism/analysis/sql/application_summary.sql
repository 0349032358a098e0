WITH ordered AS (
    SELECT *, list_position(['SUCCEEDED', 'COMPLETED', 'COMPLETE', 'RUNNING', 'FAILED', 'SKIPPED', 'KILLED',
                             'PENDING', 'UNKNOWN'], status) AS place
    FROM {{status_counts}}
), labels AS (
    SELECT app_id, attempt_id, entity,
        sum(row_count) || coalesce(
            ' (' || string_agg(row_count || ' ' || lower(status), ', ' ORDER BY place) FILTER (place > 0) || ')', '')
            AS label
    FROM ordered GROUP BY ALL
), per_run AS (
    SELECT app_id, attempt_id, map(list(entity), list(label)) AS label FROM labels GROUP BY ALL
), task_sums AS (
    SELECT app_id, attempt_id, sum(num_tasks) AS tasks, sum(num_completed_tasks) AS done
    FROM {{current_jobs}} GROUP BY ALL
)
SELECT app_id, attempt_id, app_name, status, duration AS duration_ms, spark_user, app_spark_version AS spark_version,
    coalesce(settings['spark.master'], 'N/A') AS master,
    coalesce(total_executors, 0) AS total_executors, coalesce(active_executors, 0) AS active_executors,
    coalesce(tasks, 0)::BIGINT AS total_tasks, coalesce(done, 0)::BIGINT AS completed_tasks,
    coalesce(label['jobs'], '0') AS jobs_label, coalesce(label['stages'], '0') AS stages_label,
    coalesce(label['sql'], '0') AS sql_label
FROM {{latest_attempts}}
LEFT JOIN {{run_settings}} USING (app_id, attempt_id)
LEFT JOIN {{executor_counts}} USING (app_id, attempt_id)
LEFT JOIN task_sums USING (app_id, attempt_id)
LEFT JOIN per_run USING (app_id, attempt_id)
