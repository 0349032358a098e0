SELECT DISTINCT app_id, attempt_id, execution_id, detail[2:] AS condition
FROM {{final_plan_lines}}
WHERE operator_name IN ('Filter', 'FilterExecTransformer') AND detail LIKE ' %'
