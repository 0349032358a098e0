SELECT app_id, attempt_id, stage_id, stage_attempt_id, input_bytes,
    shuffle_read_bytes + shuffle_write_bytes AS shuffle_bytes, shuffle_bytes / nullif(input_bytes, 0) AS shuffle_ratio
FROM {{current_stages}}
WHERE shuffle_bytes > 2 * input_bytes
