-- The newest good response of every request. `age` orders them from the newest.
SELECT url_path, url_query, body::JSON AS body, split_part(url_path, '/', 5) AS app_id,
    regexp_extract(split_part(url_path, '/', 6), '^[0-9]+$') AS attempt_id,
    regexp_replace(url_path, '^/api/v1/applications/[^/]+(/[0-9]+)?/?', '') AS resource,
    row_number() OVER (ORDER BY fetched_at DESC, response_id DESC) AS age
FROM api_responses
WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) IN ('OBJECT', 'ARRAY') END
QUALIFY row_number() OVER (PARTITION BY url_path, url_query ORDER BY fetched_at DESC, response_id DESC) = 1
