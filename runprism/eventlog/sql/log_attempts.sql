WITH logs AS (
    SELECT log_id, arg_max(e, seq) FILTER (event_type = 'ApplicationStart' AND (e ->> 'App ID') IS NOT NULL) AS opening,
        arg_max(e, seq) FILTER (event_type = 'LogStart') AS heading,
        arg_max(e, seq) FILTER (event_type = 'ApplicationEnd') AS closing
    FROM {{log_lines}} GROUP BY log_id
)
SELECT log_id, opening ->> 'App ID' AS app_id, coalesce(opening ->> 'App Attempt ID', '') AS attempt_id,
    opening ->> 'App Name' AS app_name, opening ->> 'User' AS spark_user, heading ->> 'Spark Version' AS spark_version,
    epoch_ms((opening ->> 'Timestamp')::BIGINT) AS start_time, epoch_ms((closing ->> 'Timestamp')::BIGINT) AS end_time,
    epoch_ms(end_time) - epoch_ms(start_time) AS duration_ms, closing IS NOT NULL AS completed,
    row_number() OVER (PARTITION BY app_id ORDER BY start_time DESC NULLS LAST, log_id DESC) = 1 AS is_latest
FROM logs
WHERE opening IS NOT NULL
