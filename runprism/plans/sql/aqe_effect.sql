WITH counts AS (
    SELECT app_id, attempt_id, execution_id,
        count(*) FILTER (kind = 'initial' AND operator_name = 'SortMergeJoin') AS initial_merge_joins,
        count(*) FILTER (kind = 'final' AND operator_name = 'SortMergeJoin') AS final_merge_joins,
        count(*) FILTER (kind = 'initial' AND operator_name LIKE 'BroadcastHashJoin%') AS initial_broadcast_joins,
        count(*) FILTER (kind = 'final' AND operator_name LIKE 'BroadcastHashJoin%') AS final_broadcast_joins,
        count(*) FILTER (kind = 'initial' AND operator_name IN ('Exchange', 'ColumnarExchange')) AS initial_exchanges,
        count(*) FILTER (kind = 'final' AND operator_name IN ('Exchange', 'ColumnarExchange')) AS final_exchanges,
        count(*) FILTER (kind = 'final' AND operator_name = 'AQEShuffleRead') AS adaptive_reads
    FROM {{plan_text_lines}} GROUP BY ALL HAVING count(DISTINCT kind) = 2
)
SELECT *, final_merge_joins < initial_merge_joins AND final_broadcast_joins > initial_broadcast_joins AS join_switched,
    join_switched OR final_exchanges < initial_exchanges OR adaptive_reads > 0 AS helped
FROM counts
