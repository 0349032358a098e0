SELECT app_id, attempt_id, stage_id, stage_attempt_id, memory_bytes_spilled, disk_bytes_spilled,
    if(disk_bytes_spilled > 0, 'severe', 'pressure') AS level
FROM {{current_stages}}
WHERE memory_bytes_spilled > 0 OR disk_bytes_spilled > 0
