SELECT app_id, attempt_id, stage_id, stage_attempt_id, count(*) AS task_count,
    covar_pop(duration, mb) / var_pop(mb) AS ms_per_mb,
    avg(duration) - covar_pop(duration, mb) / var_pop(mb) * avg(mb) AS intercept_ms,
    corr(duration, mb) ** 2 AS r_squared
FROM (SELECT *, (coalesce(input_bytes, 0) + coalesce(shuffle_read_bytes, 0)) / 1048576 AS mb FROM {{current_tasks}})
WHERE status = 'SUCCESS' AND duration IS NOT NULL AND task_metrics IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT mb) > 1 AND count(DISTINCT duration) > 1
