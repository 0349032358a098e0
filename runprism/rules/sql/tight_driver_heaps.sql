SELECT * EXCLUDE (role) FROM {{heap_use}} WHERE role = 'driver' AND usage_ratio > 0.95
