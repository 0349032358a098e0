WITH sections AS (
    SELECT app_id, attempt_id,
        unnest(['runtime', 'spark', 'hadoop', 'system', 'metrics', 'classpath']) AS section,
        unnest([[['Java Version', coalesce(runtime.java_version, '')], ['Java Home', coalesce(runtime.java_home, '')],
                 ['Scala Version', coalesce(runtime.scala_version, '')]],
                spark_properties, hadoop_properties, system_properties, metrics_properties, classpath_entries]) AS pairs
    FROM {{current_environments}}
)
SELECT app_id, attempt_id, section, pair[1] AS property_key, arg_max(pair[2], place) AS property_value
FROM (SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM sections)
WHERE pair[1] IS NOT NULL AND pair[2] IS NOT NULL
GROUP BY ALL
