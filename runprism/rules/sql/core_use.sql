WITH lives AS (
    SELECT *, coalesce({{time_text_ms: remove_time}}, if(end_time_epoch > 0, end_time_epoch, last_updated_epoch))
        - {{time_text_ms: add_time}} AS lifetime
    FROM {{current_executors}} LEFT JOIN {{current_attempts}} USING (app_id, attempt_id)
)
SELECT app_id, attempt_id, sum(total_cores * lifetime)::BIGINT AS core_ms, sum(total_duration)::BIGINT AS busy_ms,
    1 - busy_ms / core_ms AS idle_rate
FROM lives
WHERE total_cores > 0 AND lifetime > 0 AND total_duration IS NOT NULL
GROUP BY app_id, attempt_id
