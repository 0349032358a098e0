WITH stages AS (
    SELECT * FROM {{current_stages}}
    LEFT JOIN {{stage_durations}} USING (app_id, attempt_id, stage_id, stage_attempt_id)
    LEFT JOIN (
        SELECT app_id, attempt_id, stage_id, stage_attempt_id,
            max(greatest(input_bytes, output_bytes, shuffle_read_bytes, shuffle_write_bytes)) AS largest
        FROM {{current_tasks}} GROUP BY ALL
    ) USING (app_id, attempt_id, stage_id, stage_attempt_id)
    WHERE status = 'COMPLETE'
), measures AS (
    SELECT *, 'task_skew' AS metric, skew_ratio AS m, m < 2 AS ok, m > 5 AS critical FROM stages
    UNION ALL SELECT *, 'memory_spill', memory_bytes_spilled AS m, m = 0, 10 * m > input_bytes
        FROM stages WHERE input_bytes IS NOT NULL
    UNION ALL SELECT *, 'disk_spill', disk_bytes_spilled AS m, m = 0, m > 2 ** 30 FROM stages
    UNION ALL SELECT *, 'shuffle_ratio', (shuffle_read_bytes + shuffle_write_bytes) / input_bytes AS m, m < 1, m > 3
        FROM stages WHERE input_bytes > 0
    UNION ALL SELECT *, 'partition_size', shuffle_read_bytes / num_tasks AS m, m BETWEEN 2 ** 26 AND 2 ** 28,
        m NOT BETWEEN 2 ** 24 AND 2 ** 30 FROM stages WHERE shuffle_read_bytes > 0 AND num_tasks > 0
    UNION ALL SELECT *, 'max_partition', largest AS m, m < 2 * 2 ** 30, m > 5 * 2 ** 30 FROM stages
)
SELECT app_id, attempt_id, stage_id, stage_attempt_id, metric, m AS measure,
    CASE WHEN ok THEN 'OK' WHEN critical THEN 'Critical' ELSE 'Warning' END AS grade
FROM measures
WHERE m IS NOT NULL
