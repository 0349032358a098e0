WITH RECURSIVE runs AS (
    SELECT a.app_id, coalesce(g.body ->> '$.attempts[0].attemptId', '') AS run_attempt, g.body IS NULL AS failed,
        concat_ws('/', '/api/v1/applications', a.app_id, nullif(run_attempt, '')) AS base
    FROM (SELECT DISTINCT split_part(url_path, '/', 5) AS app_id FROM api_responses) a
    LEFT JOIN {{good_responses}} g ON g.url_path = '/api/v1/applications/' || a.app_id AND g.url_query IS NULL
), lists AS (
    SELECT r.app_id, r.base, r.kind, g.body
    FROM (SELECT *, unnest(['jobs', 'stages', 'allexecutors']) AS kind FROM runs) r
    LEFT JOIN {{good_responses}} g ON g.url_path = r.base || '/' || r.kind AND g.url_query IS NULL
), listings AS (
    SELECT app_id, 'sql' AS kind, base || '/sql' AS path,
        'details=true&planDescription=true&offset=%d&length=20' AS query
    FROM runs
    UNION
    SELECT app_id, 'tasks', base || '/stages/' || (stage ->> 'stageId') || '/' || (stage ->> 'attemptId')
        || '/taskList',
        'offset=%d&length=20&sortBy=ID'
    FROM (SELECT *, unnest(body -> '$[*]') AS stage FROM lists WHERE kind = 'stages')
    WHERE coalesce(stage ->> 'status', '') NOT IN ('SKIPPED', 'PENDING')
), pages AS (
    SELECT *, -20 AS start, 20::BIGINT AS documents FROM listings WHERE path IS NOT NULL
    UNION ALL
    SELECT p.app_id, p.kind, p.path, p.query, p.start + 20, json_array_length(g.body)
    FROM pages p
    LEFT JOIN {{good_responses}} g ON g.url_path = p.path AND g.url_query = printf(p.query, p.start + 20)
    WHERE p.documents >= 20
), answers AS (
    SELECT app_id, kind, documents FROM pages WHERE start >= 0
    UNION ALL SELECT app_id, kind, json_array_length(body) FROM lists
)
SELECT app_id, run_attempt AS attempt_id,
    coalesce(sum(documents) FILTER (kind = 'jobs'), 0)::BIGINT AS job_count,
    coalesce(sum(documents) FILTER (kind = 'stages'), 0)::BIGINT AS stage_count,
    coalesce(sum(documents) FILTER (kind = 'allexecutors'), 0)::BIGINT AS executor_count,
    coalesce(sum(documents) FILTER (kind = 'sql'), 0)::BIGINT AS sql_count,
    coalesce(sum(documents) FILTER (kind = 'tasks'), 0)::BIGINT AS task_count,
    count(*) FILTER (documents IS NULL) + failed::INT AS failed_requests
FROM runs JOIN answers USING (app_id)
GROUP BY app_id, run_attempt, failed
