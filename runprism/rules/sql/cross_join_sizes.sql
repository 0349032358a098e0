SELECT app_id, attempt_id, execution_id, node_id, node_name, max(input_rows) FILTER (side_no = 1) AS left_rows,
    max(input_rows) FILTER (side_no = 2) AS right_rows, left_rows::DOUBLE * right_rows AS scanned_rows
FROM {{join_inputs}}
WHERE node_name IN ('BroadcastNestedLoopJoin', 'CartesianProduct')
GROUP BY app_id, attempt_id, execution_id, node_id, node_name
HAVING count(*) = 2
