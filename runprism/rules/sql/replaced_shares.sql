SELECT app_id, attempt_id, execution_id, node_id,
    metric['number of removed data files'] / nullif(metric['number of total data files'], 0) AS file_share,
    metric['number of changed records'] / nullif(metric['number of total records'], 0) AS record_share
FROM {{measured_nodes}}
WHERE node_name = 'ReplaceData'
