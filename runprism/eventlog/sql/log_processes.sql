SELECT log_id, process_id, e ->> '/info/hostPort' AS host_port, (e ->> '/info/cores')::BIGINT AS total_cores,
    epoch_ms((e ->> 'time')::BIGINT) AS add_time,
    coalesce(list_sort(json_keys(e, '/info/logUrlInfo')), []) AS log_names,
    [e ->> ('/info/logUrlInfo/' || name) FOR name IN log_names] AS log_urls
FROM (
    SELECT log_id, e ->> 'processId' AS process_id, arg_max(e, seq) AS e
    FROM {{log_lines}} WHERE event_type = 'MiscellaneousProcessAdded' GROUP BY ALL
)
WHERE process_id IS NOT NULL
