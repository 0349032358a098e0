SELECT app_id, attempt_id, execution_id, 'long_filter' AS finding, '' AS subject, max_chars AS amount
FROM {{long_filters}}
UNION ALL
SELECT app_id, attempt_id, execution_id, layout_kind || '_scan', table_name, scan_count FROM {{full_scans}}
UNION ALL
SELECT DISTINCT app_id, attempt_id, execution_id, 'missing_statistics', table_name, 1
FROM {{file_scans}} JOIN table_layouts USING (table_name) WHERE NOT has_statistics
UNION ALL
SELECT app_id, attempt_id, execution_id, 'redundant_shuffle', shuffle_keys, redundant_count FROM {{repeated_shuffles}}
UNION ALL
SELECT app_id, attempt_id, execution_id, 'aqe_helped', '', adaptive_reads FROM {{aqe_effect}} WHERE helped
UNION ALL
SELECT app_id, attempt_id, execution_id, 'join_switched', '', initial_merge_joins - final_merge_joins
FROM {{aqe_effect}} WHERE join_switched
