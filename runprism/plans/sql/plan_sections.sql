SELECT app_id, attempt_id, execution_id, kind,
    row_number() OVER (PARTITION BY app_id, attempt_id, execution_id, kind ORDER BY section_no) AS ordinal,
    count(*) AS line_count, string_agg(line, chr(10) ORDER BY line_no) AS section_text
FROM {{plan_text_lines}}
WHERE section_no > 0
GROUP BY app_id, attempt_id, execution_id, kind, section_no
