SELECT * FROM {{plan_nodes}} QUALIFY bool_or(is_native) OVER (PARTITION BY app_id, attempt_id)
