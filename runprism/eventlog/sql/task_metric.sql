-- The metric at path $1 of the task event `e`.
CASE WHEN json_type(e, '/Task Metrics') = 'OBJECT' THEN coalesce((e ->> ('/Task Metrics/' || $1))::BIGINT, 0) END
