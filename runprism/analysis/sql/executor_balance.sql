SELECT app_id, attempt_id, count(*) AS added_count, count(*) FILTER (NOT is_active) AS removed_count,
    first(executor_id ORDER BY busy DESC, executor_id) AS busiest_executor_id, max(busy) AS busiest_ms,
    avg(busy) AS mean_ms, max(busy) / nullif(avg(busy), 0) AS load_skew
FROM (SELECT *, coalesce(total_duration, 0) AS busy FROM {{current_executors}} WHERE executor_id <> 'driver')
GROUP BY ALL
