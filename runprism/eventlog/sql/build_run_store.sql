SELECT log_id, app_id, attempt_id, start_time::DATE AS start_date, completed,
    (SELECT count(*) FROM {{job_events}} x WHERE x.log_id = a.log_id) AS job_count,
    (SELECT count(*) FROM {{log_stages}} x WHERE x.log_id = a.log_id) AS stage_count,
    (SELECT count(*) FROM {{task_events}} x WHERE x.log_id = a.log_id) AS task_count,
    (SELECT count(*) FROM {{log_executors}} x WHERE x.log_id = a.log_id) AS executor_count,
    (SELECT count(*) FROM {{execution_events}} x WHERE x.log_id = a.log_id) AS sql_count
FROM {{log_attempts}} a
