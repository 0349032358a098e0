SELECT app_id, attempt_id, execution_id, count(*) AS long_conditions, max(length(condition)) AS max_chars
FROM {{filter_conditions}}
WHERE length(condition) > 1000
GROUP BY ALL
