WITH files AS (
    SELECT DISTINCT file_path, regexp_extract(file_path, '^(?:(.*)/)?events_([0-9]+)_[^/]*$', ['folder', 'n']) AS roll
    FROM event_log_lines
), logs AS (
    SELECT if(roll.n = '', file_path, roll.folder) AS log_id, count(*) AS file_count,
        list(try_cast(roll.n AS BIGINT)) AS numbers
    FROM files GROUP BY ALL
), lines AS (
    SELECT log_id, count(event_type) AS events, count(*) - count(event_type) AS rejects,
        list(DISTINCT event_type) AS kinds
    FROM {{log_lines}} GROUP BY log_id
), items AS (
    SELECT log_id, event_type LIKE 'Job%' AS is_job,
        if(event_type LIKE 'Job%', e ->> 'Job ID', e ->> '/Task Info/Task ID')::BIGINT AS item_id,
        bool_or(event_type LIKE '%Start') AS started, bool_or(event_type LIKE '%End') AS ended
    FROM {{log_lines}}
    WHERE event_type IN ('JobStart', 'JobEnd', 'TaskStart')
        OR (event_type = 'TaskEnd' AND (e ->> '/Task End Reason/Reason') IS DISTINCT FROM 'Resubmitted')
    GROUP BY 1, 2, 3
)
SELECT log_id, file_count, coalesce(events, 0) AS event_count, coalesce(rejects, 0) AS rejected_count,
    len([n FOR n IN range(1, coalesce(list_max(numbers), 0)) IF NOT list_contains(numbers, n)]) AS missing_files,
    coalesce(no_start, 0) AS missing_starts, coalesce(no_end, 0) AS missing_ends,
    CASE WHEN list_contains(kinds, 'ApplicationStart') IS NOT TRUE THEN 'INCOMPLETE'
         WHEN missing_files + missing_starts > 0 THEN 'INCOMPLETE'
         WHEN NOT list_contains(kinds, 'ApplicationEnd') THEN 'RUNNING'
         WHEN missing_ends > 0 THEN 'INCOMPLETE' ELSE 'COMPLETE' END AS verdict
FROM logs LEFT JOIN lines USING (log_id) LEFT JOIN (
    SELECT log_id, count(item_id) FILTER (NOT started) AS no_start, count(item_id) FILTER (NOT ended) AS no_end
    FROM items GROUP BY log_id
) USING (log_id)
