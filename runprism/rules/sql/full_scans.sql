WITH layouts AS (
    SELECT table_name, unnest(['partition', 'clustering', 'zorder']) AS layout_kind,
        list_distinct(unnest([partition_columns, clustering_columns, zorder_columns])) AS names
    FROM table_layouts
)
SELECT app_id, attempt_id, execution_id, table_name, layout_kind, count(*) AS scan_count
FROM {{file_scans}} JOIN layouts USING (table_name)
WHERE len(names) > 0
    AND NOT list_bool_or([regexp_matches(filters, '(?i)(^|\W)' || regexp_escape(name) || '#') FOR name IN names])
GROUP BY ALL
