SELECT *,
    CASE WHEN small_bytes < 10 * 2 ** 20 THEN 1
         WHEN small_bytes < 100 * 2 ** 20 AND large_bytes > 10 * 2 ** 30 THEN 2
         WHEN small_bytes < 2 ** 30 AND large_bytes > 300 * 2 ** 30 THEN 3
         WHEN small_bytes < 5 * 2 ** 30 AND large_bytes > 2 ** 40 THEN 4 END AS tier
FROM (
    SELECT app_id, attempt_id, execution_id, node_id, min(input_bytes) AS small_bytes, max(input_bytes) AS large_bytes
    FROM {{join_inputs}} WHERE node_name = 'SortMergeJoin' GROUP BY ALL HAVING count(*) = 2 AND count(input_bytes) = 2
)
WHERE tier IS NOT NULL
