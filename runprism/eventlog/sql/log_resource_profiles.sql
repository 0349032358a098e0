WITH scopes AS (
    SELECT log_id, (e ->> 'Resource Profile Id')::BIGINT AS profile_id, unnest(['executor', 'task']) AS scope,
        unnest(json_extract(arg_max(e, seq), ['Executor Resource Requests', 'Task Resource Requests'])) AS entries
    FROM {{log_lines}} WHERE event_type = 'ResourceProfileAdded' AND profile_id IS NOT NULL GROUP BY log_id, profile_id
)
SELECT log_id, profile_id, scope, entry.key AS resource_name,
    last((entry.value ->> 'Amount')::DOUBLE ORDER BY entry.id) AS amount
FROM scopes, json_each(entries) AS entry
WHERE json_type(entries) = 'OBJECT'
GROUP BY ALL
