SELECT app_id, attempt_id, execution_id, plan_view,
    coalesce(string_agg(section_text, E'\n\n' ORDER BY ordinal) FILTER (kind = plan_view), plan_description, '')
        AS plan_text,
    count(kind) AS section_count, count(kind) > 0 AS is_adaptive
FROM (SELECT *, unnest(['full', 'initial', 'final']) AS plan_view FROM {{current_executions}})
LEFT JOIN {{plan_sections}} USING (app_id, attempt_id, execution_id)
GROUP BY app_id, attempt_id, execution_id, plan_view, plan_description
