SELECT *, if(gb_per_core < 4, 'pressure', 'waste') AS level,
    memory_bytes * (SELECT count(*) FROM {{current_executors}} e
                    WHERE e.app_id = r.app_id AND e.attempt_id = r.attempt_id AND executor_id <> 'driver')
        AS cluster_memory_bytes
FROM {{memory_per_core}} r
WHERE gb_per_core NOT BETWEEN 4 AND 16
