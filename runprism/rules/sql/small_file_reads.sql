SELECT app_id, attempt_id, execution_id, node_id, node_name, metric['number of files read'] AS file_count,
    metric['size of files read'] AS total_bytes, total_bytes / file_count AS mean_bytes
FROM {{measured_nodes}}
WHERE file_count > 100 AND mean_bytes < 3145728
