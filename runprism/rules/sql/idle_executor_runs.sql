SELECT app_id, attempt_id, count(*) AS executor_count, count(*) FILTER (total_tasks = 0) AS idle_count,
    avg((total_tasks = 0)::INT) AS idle_share, dynamic_allocation
FROM {{current_executors}} LEFT JOIN {{allocation_modes}} USING (app_id, attempt_id)
WHERE executor_id <> 'driver' AND total_tasks IS NOT NULL
GROUP BY ALL
HAVING idle_share > 0.5
