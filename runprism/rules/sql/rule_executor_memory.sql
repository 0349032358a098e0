SELECT * EXCLUDE (role), if(usage_ratio < 0.7, 'over_provisioned', 'under_provisioned') AS level,
    if(usage_ratio < 0.7, peak_bytes, memory_bytes) * 1.2::DOUBLE AS suggested_bytes
FROM {{heap_use}}
WHERE role = 'executor' AND usage_ratio NOT BETWEEN 0.7 AND 0.95
