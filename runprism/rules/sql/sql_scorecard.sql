WITH files AS (
    SELECT app_id, attempt_id, execution_id,
        unnest([metric['number of files read'], metric['number of written files']]) AS file_count,
        unnest([metric['size of files read'], metric['written output']]) AS bytes
    FROM {{measured_nodes}}
), measures AS (
    SELECT app_id, attempt_id, execution_id, 'file_size' AS metric, min(bytes / file_count) AS m,
        m > 2 ** 26 AS ok, m < 3 * 2 ** 20 AS critical FROM files WHERE file_count > 0 GROUP BY 1, 2, 3
    UNION ALL SELECT app_id, attempt_id, execution_id, 'broadcast_size', max(data_bytes) AS m, m < 2 ** 28, m > 2 ** 30
        FROM {{broadcast_sizes}} GROUP BY 1, 2, 3
    UNION ALL SELECT app_id, attempt_id, execution_id, 'cross_join_rows', max(scanned_rows) AS m, m < 1e9, m > 1e10
        FROM {{cross_join_sizes}} GROUP BY 1, 2, 3
    UNION ALL SELECT app_id, attempt_id, execution_id, 'filter_length', max(length(condition)) AS m, m < 500, m > 1000
        FROM {{filter_conditions}} GROUP BY 1, 2, 3
    UNION ALL SELECT app_id, attempt_id, execution_id, 'files_replaced', max(file_share) AS m, m < 0.3, m > 0.6
        FROM {{replaced_shares}} GROUP BY 1, 2, 3
)
SELECT app_id, attempt_id, execution_id, metric, m AS measure,
    CASE WHEN critical THEN 'Critical' WHEN ok THEN 'OK' ELSE 'Warning' END AS grade
FROM measures
WHERE m IS NOT NULL
