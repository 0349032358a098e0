SELECT app_id, row_number() OVER (ORDER BY start_time_epoch DESC, app_id) AS row_no, app_name, attempt_id,
    epoch_ms(start_time_epoch) AS start_time, duration AS duration_ms
FROM {{latest_attempts}}
WHERE status = 'COMPLETED' AND start_time_epoch IS NOT NULL
QUALIFY row_no <= 10
