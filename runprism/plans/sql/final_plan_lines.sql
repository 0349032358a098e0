SELECT * FROM {{plan_text_lines}}
QUALIFY kind = 'final' OR count(*) FILTER (kind = 'final') OVER (PARTITION BY app_id, attempt_id, execution_id) = 0
