SELECT n.log_id, n.execution_id, n.plan_version, n.node_id, n.node_name, n.node ->> 'simpleString' AS detail,
    if(n.node_name LIKE 'WholeStageCodegen%', NULL, p.node_id) AS parent_id
FROM {{logged_plan_nodes}} n
LEFT JOIN {{logged_plan_nodes}} p
    ON p.log_id = n.log_id AND p.execution_id = n.execution_id AND p.plan_version = n.plan_version
        AND p.path = n.parent_path
