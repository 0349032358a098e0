-- Every non-blank line once, with its log, its place `seq` in that log, and its event if it is one.
WITH lines AS (
    SELECT DISTINCT file_path, line_no, line_text,
        regexp_extract(file_path, '^(?:(.*)/)?events_([0-9]+)_[^/]*$', ['folder', 'n']) AS roll
    FROM event_log_lines WHERE trim(line_text, ' ') <> ''
)
SELECT if(roll.n = '', file_path, roll.folder) AS log_id, file_path, line_no, line_text,
    row_number() OVER (PARTITION BY log_id ORDER BY try_cast(roll.n AS BIGINT), file_path, line_no) AS seq,
    if(json_valid(line_text), line_text, NULL)::JSON AS e,
    CASE WHEN json_type(e, '$.Event') = 'VARCHAR'
         THEN regexp_replace(string_split(e ->> 'Event', '.')[-1], '^SparkListener', '') END AS event_type
FROM lines
