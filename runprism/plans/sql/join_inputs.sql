WITH RECURSIVE below AS (
    SELECT app_id, attempt_id, execution_id, node_id, node_name, from_id AS child_id, [from_id] AS path
    FROM {{plan_nodes}} JOIN {{plan_edges}} USING (app_id, attempt_id, execution_id)
    WHERE to_id = node_id AND (node_name LIKE '%Join%' OR node_name = 'CartesianProduct')
    UNION ALL
    SELECT app_id, attempt_id, execution_id, node_id, node_name, child_id, list_append(path, from_id)
    FROM below JOIN {{plan_edges}} USING (app_id, attempt_id, execution_id)
    WHERE to_id = path[-1] AND NOT list_contains(path, from_id)
), reached AS (
    SELECT below.*, metric['number of output rows'] AS row_count,
        coalesce(metric['data size'], metric['size of files read']) AS bytes
    FROM below JOIN {{measured_nodes}} m USING (app_id, attempt_id, execution_id)
    WHERE m.node_id = path[-1]
)
SELECT app_id, attempt_id, execution_id, node_id, child_id, node_name,
    row_number() OVER (PARTITION BY app_id, attempt_id, execution_id, node_id ORDER BY child_id) AS side_no,
    first(row_count ORDER BY len(path), path[-1]) FILTER (row_count IS NOT NULL) AS input_rows,
    first(bytes ORDER BY len(path), path[-1]) FILTER (bytes IS NOT NULL) AS input_bytes
FROM reached
GROUP BY app_id, attempt_id, execution_id, node_id, child_id, node_name
