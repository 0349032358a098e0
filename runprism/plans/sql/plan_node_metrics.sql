WITH units (suffix, factor, unit) AS (
    VALUES ('', 1::BIGINT, 'count'), (' B', 1, 'bytes'), (' KiB', 1024, 'bytes'), (' MiB', 1048576, 'bytes'),
        (' GiB', 1073741824, 'bytes'), (' TiB', 1099511627776, 'bytes'),
        (' ms', 1, 'ms'), (' s', 1000, 'ms'), (' m', 60000, 'ms'), (' h', 3600000, 'ms')
), totals AS (
    SELECT app_id, attempt_id, execution_id, node_id, metric.metric_name, node_name,
        regexp_extract(replace(string_split(string_split(metric.metric_value, chr(10))[-1], ' (')[1], ',', ''),
                       '^(-?[0-9]+(?:\.[0-9]+)?)(.*)$', ['number', 'suffix']) AS total
    FROM (SELECT *, unnest(metrics) AS metric, generate_subscripts(metrics, 1) AS slot FROM {{plan_nodes}})
    WHERE metric.metric_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, attempt_id, execution_id, node_id,
        metric.metric_name ORDER BY slot) = 1
)
SELECT app_id, attempt_id, execution_id, node_id, metric_name, node_name,
    round(try_cast(total.number AS DECIMAL(38, 6)) * factor)::BIGINT AS amount, unit
FROM totals LEFT JOIN units ON total.number <> '' AND total.suffix = units.suffix
