WITH recorded AS (
    SELECT r.* FROM {{regressed_executions}} r JOIN {{current_executions}} USING (app_id, attempt_id, execution_id)
    QUALIFY count(nodes) OVER (PARTITION BY request_id, query_name) = 2
)
SELECT request_id, query_name, split_part(node_name, ' ', 1) AS operator_name,
    count(*) FILTER (side = 'baseline') AS baseline_count, count(*) FILTER (side = 'candidate') AS candidate_count,
    candidate_count - baseline_count AS count_change
FROM recorded JOIN {{plan_nodes}} USING (app_id, attempt_id, execution_id)
WHERE node_name IS NOT NULL AND operator_name <> 'WholeStageCodegen'
GROUP BY request_id, query_name, operator_name
HAVING count_change <> 0
