SELECT app_id, attempt_id, execution_id, regexp_extract(detail, '^ [^ ]+ ([^\[]*)\[', 1) AS table_name,
    regexp_extract(detail, 'DataFilters: \[([^\]]*)', 1) || ' '
        || regexp_extract(detail, 'PartitionFilters: \[([^\]]*)', 1)
        AS filters
FROM {{final_plan_lines}}
WHERE operator_name IN ('FileScan', 'FileScanTransformer')
