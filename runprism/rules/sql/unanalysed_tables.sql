SELECT app_id, attempt_id, table_name, count(DISTINCT execution_id) AS execution_count, table_format
FROM {{file_scans}} JOIN table_layouts USING (table_name)
WHERE has_statistics = false
GROUP BY ALL
