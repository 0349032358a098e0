WITH measures AS (
    SELECT app_id, attempt_id, 'gc_ratio' AS metric, sum(total_gc_time) / sum(total_duration) AS m,
        m < 0.05 AS ok, m > 0.15 AS critical
    FROM {{current_executors}} WHERE total_gc_time IS NOT NULL AND total_duration > 0 GROUP BY app_id, attempt_id
    UNION ALL SELECT app_id, attempt_id, 'memory_per_core', gb_per_core AS m, m BETWEEN 4 AND 8, m NOT BETWEEN 2 AND 16
        FROM {{memory_per_core}}
    UNION ALL SELECT app_id, attempt_id, 'idle_cores', idle_rate AS m, m < 0.2, m > 0.5 FROM {{core_use}}
    UNION ALL SELECT app_id, attempt_id, 'executor_memory', usage_ratio AS m, m BETWEEN 0.7 AND 0.9,
        m NOT BETWEEN 0.5 AND 0.95 FROM {{heap_use}} WHERE role = 'executor'
    UNION ALL SELECT app_id, attempt_id, 'driver_heap', usage_ratio AS m, m < 0.8, m > 0.95
        FROM {{heap_use}} WHERE role = 'driver'
)
SELECT app_id, attempt_id, metric, m AS measure,
    CASE WHEN critical THEN 'Critical' WHEN ok THEN 'OK' ELSE 'Warning' END AS grade
FROM measures
WHERE m IS NOT NULL
