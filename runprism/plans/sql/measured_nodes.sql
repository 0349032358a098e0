-- Every node with the map `metric` of its known metric numbers.
SELECT * FROM {{plan_nodes}}
LEFT JOIN (
    SELECT app_id, attempt_id, execution_id, node_id, map(list(metric_name), list(amount)) AS metric
    FROM {{plan_node_metrics}} GROUP BY ALL
) USING (app_id, attempt_id, execution_id, node_id)
