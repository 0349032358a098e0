SELECT p.app_id, p.app_name, p.fetched_at, coalesce(a.attempt_id, '') AS attempt_id,
    a.* EXCLUDE (app_id, app_name, attempt_id),
    CASE WHEN a.completed = false THEN 'RUNNING' ELSE 'COMPLETED' END AS status
FROM {{current_applications}} p
LEFT JOIN {{current_attempts}} a ON a.app_id = p.app_id AND a.list_position = 1
