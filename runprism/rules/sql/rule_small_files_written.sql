SELECT app_id, attempt_id, execution_id, node_id, metric['number of written files'] AS file_count,
    metric['written output'] AS total_bytes, total_bytes / file_count AS mean_bytes,
    CASE WHEN metric['number of dynamic part'] > 0 THEN file_count / metric['number of dynamic part'] END
        AS files_per_partition,
    if(files_per_partition IS NULL, 'repartition_to_count', 'repartition_by_key') AS remedy,
    greatest(ceil(total_bytes / 2 ** 27), 1)::BIGINT AS suggested_files
FROM {{measured_nodes}}
WHERE file_count > 100 AND mean_bytes < 3145728
