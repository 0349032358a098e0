SELECT app_id AS candidate_app_id, lag(app_id) OVER reruns AS baseline_app_id, app_name,
    epoch_ms(lag(start_time_epoch) OVER reruns) AS baseline_start, epoch_ms(start_time_epoch) AS candidate_start,
    CASE WHEN duration > 0 AND lag(duration) OVER reruns > 0 THEN lag(duration) OVER reruns / duration END AS speedup
FROM {{latest_attempts}}
WHERE app_name IS NOT NULL AND start_time_epoch IS NOT NULL AND status = 'COMPLETED'
WINDOW reruns AS (PARTITION BY app_name ORDER BY start_time_epoch, app_id)
QUALIFY baseline_app_id IS NOT NULL
