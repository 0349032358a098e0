-- A node's `path` is the list of child positions that leads to it, so paths sort in pre-order.
WITH RECURSIVE tree AS (
    SELECT log_id, execution_id, unnest(['initial', 'final']) AS plan_version,
        unnest([opening -> 'sparkPlanInfo', coalesce(adapted -> 'sparkPlanInfo', opening -> 'sparkPlanInfo')]) AS node,
        []::BIGINT[] AS path, NULL::BIGINT[] AS parent_path
    FROM {{execution_events}}
    UNION ALL
    SELECT log_id, execution_id, plan_version, unnest(node -> '$.children[*]'),
        list_append(path, generate_subscripts(node -> '$.children[*]', 1)),
        if(regexp_matches(node ->> 'nodeName', '^InputAdapter$|QueryStage$|^WholeStageCodegen'), parent_path, path)
    FROM tree
)
SELECT *, node ->> 'nodeName' AS node_name,
    row_number() OVER (PARTITION BY log_id, execution_id, plan_version ORDER BY path) - 1 AS node_id
FROM tree
WHERE node IS NOT NULL AND NOT regexp_matches(coalesce(node_name, ''), '^InputAdapter$|QueryStage$')
