SELECT app_id, attempt_id, execution_id, node_id, node_name, metric['data size'] AS data_bytes
FROM {{measured_nodes}}
WHERE node_name IN ('BroadcastExchange', 'ColumnarBroadcastExchange')
