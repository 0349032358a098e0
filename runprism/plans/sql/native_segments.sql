WITH RECURSIVE kept AS (
    SELECT app_id, attempt_id, execution_id, node_id, is_native FROM {{plan_nodes}}
    WHERE is_native OR node_name IN ('ColumnarExchange', 'ColumnarBroadcastExchange', 'AQEShuffleRead')
), neighbours AS (
    SELECT app_id, attempt_id, execution_id, unnest([from_id, to_id]) AS reached_id, unnest([to_id, from_id]) AS node_id
    FROM {{plan_edges}}
), reach AS (
    SELECT app_id, attempt_id, execution_id, node_id AS member_id, is_native, node_id AS reached_id FROM kept
    UNION
    SELECT app_id, attempt_id, execution_id, member_id, reach.is_native, node_id
    FROM reach JOIN neighbours USING (app_id, attempt_id, execution_id, reached_id)
    JOIN kept USING (app_id, attempt_id, execution_id, node_id)
), segments AS (
    SELECT app_id, attempt_id, execution_id, segment_id, list(member_id) AS members,
        count(*) FILTER (is_native) AS native_nodes
    FROM (SELECT * EXCLUDE (reached_id), min(reached_id) AS segment_id FROM reach GROUP BY ALL)
    GROUP BY ALL
)
SELECT app_id, attempt_id, execution_id, segment_id, len(members) AS node_count, native_nodes,
    count(*) FILTER (list_contains(members, from_id) <> list_contains(members, to_id)) AS boundary_edges
FROM segments LEFT JOIN {{plan_edges}} USING (app_id, attempt_id, execution_id)
WHERE native_nodes > 0
GROUP BY ALL
