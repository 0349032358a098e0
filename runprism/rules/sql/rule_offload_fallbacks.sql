SELECT app_id, attempt_id, execution_id, node_id, node_name,
    CASE node_name WHEN 'SortMergeJoin' THEN 'ShuffledHashJoinExecTransformer'
                   WHEN 'HashAggregate' THEN 'RegularHashAggregateExecTransformer'
                   WHEN 'Sort' THEN 'SortExecTransformer' END AS expected_native
FROM {{accelerated_nodes}}
WHERE NOT is_native AND node_name NOT LIKE '%Columnar%' AND node_name NOT LIKE 'WholeStageCodegen%'
    AND node_name NOT IN ('AdaptiveSparkPlan', 'AQEShuffleRead')
