SELECT file_path, line_no, log_id, event_type, length(line_text) AS line_chars
FROM {{log_lines}}
WHERE event_type IS NOT NULL AND file_path NOT LIKE '%.inprogress'
