WITH written AS (
    SELECT app_id, attempt_id, execution_id,
        regexp_extract(string_agg(line, chr(10) ORDER BY line_no), 'IcebergWrite\(table=([^,]*),', 1) AS table_name
    FROM {{final_plan_lines}} GROUP BY ALL
), findings AS (
    SELECT app_id, attempt_id, split_part(node_name, ' ', 3) AS table_name, 'compact' AS need, total_bytes, file_count
    FROM {{small_file_reads}} WHERE split_part(node_name, ' ', 1) IN ('Scan', 'ScanTransformer')
    UNION ALL
    SELECT app_id, attempt_id, table_name, 'merge_on_read', NULL, NULL
    FROM {{wasteful_replacements}} JOIN written USING (app_id, attempt_id, execution_id) WHERE inefficient
    UNION ALL
    SELECT app_id, attempt_id, table_name, 'collect_statistics', NULL, NULL FROM {{unanalysed_tables}}
)
SELECT table_name,
    CASE WHEN need = 'compact' AND lower(table_format) = 'delta' THEN 'OPTIMIZE'
         WHEN need = 'compact' AND lower(table_format) = 'iceberg' THEN 'rewrite_data_files' ELSE need END AS action,
    table_format, count(*) AS finding_count, count(DISTINCT (app_id, attempt_id)) AS run_count,
    sum(total_bytes) / sum(file_count) AS mean_file_bytes
FROM findings LEFT JOIN table_layouts USING (table_name)
WHERE table_name <> ''
GROUP BY ALL
