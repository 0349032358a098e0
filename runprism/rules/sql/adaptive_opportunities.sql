SELECT app_id, attempt_id, 'disabled' AS reason, 1::BIGINT AS case_count
FROM {{run_settings}}
WHERE lower(trim(settings['spark.sql.adaptive.enabled'])) = 'false'
UNION ALL
SELECT app_id, attempt_id, 'small_join_side', count(DISTINCT (execution_id, node_id))
FROM {{join_inputs}}
WHERE node_name = 'SortMergeJoin' AND input_bytes < 10 * 2 ** 20
GROUP BY ALL
UNION ALL
SELECT app_id, attempt_id, 'small_partitions', count(*)
FROM {{current_stages}}
WHERE status = 'COMPLETE' AND num_tasks > 100 AND shuffle_read_bytes > 0 AND shuffle_read_bytes < num_tasks * 2 ** 24
GROUP BY ALL
