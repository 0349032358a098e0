SELECT e.app_id, e.attempt_id, e.execution_id, edge.from_id, edge.to_id, min(e.place) AS place
FROM (SELECT app_id, attempt_id, execution_id, unnest(edges) AS edge, generate_subscripts(edges, 1) AS place
      FROM {{current_executions}}) e
JOIN {{plan_nodes}} a
    ON (a.app_id, a.attempt_id, a.execution_id, a.node_id) = (e.app_id, e.attempt_id, e.execution_id, edge.from_id)
JOIN {{plan_nodes}} b
    ON (b.app_id, b.attempt_id, b.execution_id, b.node_id) = (e.app_id, e.attempt_id, e.execution_id, edge.to_id)
GROUP BY ALL
