SELECT request_id, query_name, side, app_id, attempt_id, execution_id
FROM {{top_query_changes}}
JOIN {{request_sides}} USING (request_id)
JOIN {{latest_query_times}} USING (app_id, attempt_id, query_name)
WHERE status = 'REGRESSED'
