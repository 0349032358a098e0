SELECT app_id, attempt_id, execution_id, status, description, duration, error_message, success_job_ids,
    length(plan_description) AS plan_chars, len(nodes) AS node_count, len(edges) AS edge_count
FROM {{current_executions}}
