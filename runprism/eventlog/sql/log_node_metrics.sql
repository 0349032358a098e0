WITH declared AS (
    SELECT log_id, execution_id, node_id, metric ->> 'name' AS metric_name, node_name,
        metric ->> 'metricType' AS metric_type,
        (metric ->> 'accumulatorId')::BIGINT AS id
    FROM (SELECT *, unnest(node -> '$.metrics[*]') AS metric, generate_subscripts(node -> '$.metrics[*]', 1) AS place
          FROM {{logged_plan_nodes}} WHERE plan_version = 'final')
    WHERE metric_type IN ('sum', 'size', 'timing') AND metric_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id, execution_id, node_id, metric_name ORDER BY place) = 1
), updates AS (
    SELECT log_id, (item ->> 'ID')::BIGINT AS id, try_cast(item ->> 'Update' AS BIGINT) AS amount
    FROM (SELECT log_id, unnest(e -> '$."Task Info".Accumulables[*]') AS item FROM {{task_ends}}
        WHERE status = 'SUCCESS')
    WHERE regexp_full_match(item ->> 'Update', '-?[0-9]+')
    UNION ALL
    SELECT log_id, pair[1], arg_max(pair[2], (seq, place))
    FROM (SELECT log_id, seq, unnest((e -> 'accumUpdates')::BIGINT[][]) AS pair,
              generate_subscripts(e -> '$.accumUpdates[*]', 1) AS place
          FROM {{log_lines}} WHERE event_type = 'DriverAccumUpdates' AND (e ->> 'executionId') IS NOT NULL)
    WHERE pair[2] IS NOT NULL
    GROUP BY ALL
)
SELECT log_id, execution_id, node_id, metric_name, node_name, metric_type, sum(amount)::BIGINT AS amount
FROM declared JOIN updates USING (log_id, id)
GROUP BY ALL
