-- Every line of every plan text, with the number and kind of the section it is in.
WITH lines AS (
    SELECT app_id, attempt_id, execution_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(plan_description, chr(10)) AS lines FROM {{current_executions}})
), marked AS (
    SELECT *, nullif(lower(regexp_extract(line, '^\+?-?\s*==\s*(Initial|Final) Plan\s*==', 1)), '') AS opens,
        regexp_extract(line, '^[ :+-]*(?:\*\([0-9]+\) )?([A-Za-z0-9]*)(.*)$', ['name', 'detail']) AS parts
    FROM lines
)
SELECT app_id, attempt_id, execution_id, line_no, line, parts.name AS operator_name, parts.detail,
    count(opens) OVER so_far AS section_no, last_value(opens IGNORE NULLS) OVER so_far AS kind
FROM marked
WINDOW so_far AS (PARTITION BY app_id, attempt_id, execution_id ORDER BY line_no)
