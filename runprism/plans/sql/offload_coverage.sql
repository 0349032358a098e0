SELECT app_id, attempt_id, execution_id, count(*) AS total_nodes, count(*) FILTER (is_native) AS native_nodes,
    avg(is_native::INT) AS coverage, count(*) FILTER (node_name = 'VeloxColumnarToRow') AS to_row_count,
    count(*) FILTER (node_name = 'RowToVeloxColumnar') AS to_columnar_count
FROM {{accelerated_nodes}}
GROUP BY ALL
