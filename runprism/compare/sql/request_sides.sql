SELECT * FROM (
    SELECT request_id, unnest(['baseline', 'candidate']) AS side, unnest([baseline_app_id, candidate_app_id]) AS app_id
    FROM comparison_requests
)
LEFT JOIN (SELECT app_id, attempt_id, app_name, duration FROM {{latest_attempts}}) USING (app_id)
