WITH in_stages(app_id, attempt_id, stage_id, stage_attempt_id, rule_name) AS (
    SELECT app_id, attempt_id, stage_id, stage_attempt_id, 'rule_task_skew'
        FROM {{skewed_stages}}
    UNION ALL SELECT app_id, attempt_id, stage_id, stage_attempt_id, 'rule_stragglers'
        FROM {{rule_stragglers}}
    UNION ALL SELECT app_id, attempt_id, stage_id, stage_attempt_id, 'rule_stage_gc'
        FROM {{gc_heavy_stages}}
    UNION ALL SELECT app_id, attempt_id, stage_id, stage_attempt_id, 'rule_shuffle_heavy'
        FROM {{shuffle_heavy_stages}}
    UNION ALL SELECT app_id, attempt_id, stage_id, stage_attempt_id, 'rule_fetch_wait'
        FROM {{waiting_stages}}
    UNION ALL SELECT app_id, attempt_id, stage_id, stage_attempt_id, 'rule_spill'
        FROM {{spilling_stages}}
    UNION ALL SELECT app_id, attempt_id, stage_id, stage_attempt_id, 'rule_large_partition'
        FROM {{large_partition_stages}}
    UNION ALL SELECT app_id, attempt_id, stage_id, stage_attempt_id, 'rule_shuffle_partitions'
        FROM {{mispartitioned_stages}}
), in_plans(app_id, attempt_id, execution_id, rule_name) AS (
    SELECT app_id, attempt_id, execution_id, 'rule_small_files_read' FROM {{small_file_reads}}
    UNION ALL SELECT app_id, attempt_id, execution_id, 'rule_small_files_written' FROM {{rule_small_files_written}}
    UNION ALL SELECT app_id, attempt_id, execution_id, 'rule_large_broadcast' FROM {{large_broadcasts}}
    UNION ALL SELECT app_id, attempt_id, execution_id, 'rule_broadcast_candidate' FROM {{broadcast_candidates}}
    UNION ALL SELECT app_id, attempt_id, execution_id, 'rule_large_cross_join' FROM {{large_cross_joins}}
    UNION ALL SELECT app_id, attempt_id, execution_id, 'rule_long_filter' FROM {{long_filters}}
    UNION ALL SELECT app_id, attempt_id, execution_id, 'rule_full_scan' FROM {{full_scans}}
    UNION ALL SELECT app_id, attempt_id, execution_id, 'rule_table_replace' FROM {{wasteful_replacements}}
    UNION ALL SELECT app_id, attempt_id, execution_id, 'rule_offload_fallbacks' FROM {{rule_offload_fallbacks}}
), findings AS (
    SELECT *, true AS in_plan FROM in_plans
    UNION ALL
    SELECT app_id, attempt_id, execution_id, rule_name, false
    FROM in_stages JOIN {{execution_stages}} USING (app_id, attempt_id, stage_id, stage_attempt_id)
)
SELECT app_id, attempt_id, execution_id, duration AS duration_ms,
    row_number() OVER (PARTITION BY app_id, attempt_id ORDER BY duration DESC NULLS LAST, execution_id) AS row_no,
    count(*) FILTER (in_plan) AS plan_findings, count(*) FILTER (NOT in_plan) AS stage_findings,
    list_sort(list_distinct(list(rule_name))) AS rule_names
FROM {{current_executions}}
SEMI JOIN {{latest_attempts}} USING (app_id, attempt_id)
LEFT JOIN findings USING (app_id, attempt_id, execution_id)
GROUP BY app_id, attempt_id, execution_id, duration
