WITH sections AS (
    SELECT log_id, unnest(['runtime', 'spark', 'hadoop', 'system', 'metrics', 'classpath']) AS section,
        unnest(json_extract(arg_max(e, seq), ['JVM Information', 'Spark Properties', 'Hadoop Properties',
                                              'System Properties', 'Metrics Properties',
                                              'Classpath Entries'])) AS entries
    FROM {{log_lines}} WHERE event_type = 'EnvironmentUpdate' GROUP BY log_id
)
SELECT log_id, section, entry.key AS property_key, last(entry.value ->> '$' ORDER BY entry.id) AS property_value
FROM sections, json_each(entries) AS entry
WHERE json_type(entries) = 'OBJECT'
GROUP BY ALL
