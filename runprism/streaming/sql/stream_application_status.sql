SELECT app_id, app_name, attempt_id, status,
    if(status = 'RUNNING', last_updated_epoch - start_time_epoch, duration) AS elapsed_ms,
    make_timestamp(epoch_us(fetched_at)) AS last_polled_at
FROM {{latest_attempts}}
