SELECT app_id, attempt_id, count(*) AS total_executors, count(*) FILTER (is_active) AS active_executors
FROM {{current_executors}}
GROUP BY ALL
