WITH RECURSIVE lines AS (
    SELECT *, (app_id, attempt_id, execution_id, section_no) AS part, length(regexp_extract(line, '^[ :+-]*')) AS depth,
        CASE WHEN operator_name IN ('Exchange', 'ColumnarExchange')
            THEN regexp_extract_all(detail, '^ hashpartitioning\((.*), [0-9]+\)', 1)[1] END AS shuffle_keys
    FROM {{final_plan_lines}}
    WHERE operator_name <> ''
), parents AS (
    SELECT part, child.line_no, max(parent.line_no) AS parent_no
    FROM lines child JOIN lines parent USING (part)
    WHERE parent.line_no < child.line_no AND parent.depth < child.depth
    GROUP BY ALL
), fed AS (
    SELECT part, parent_no AS line_no, shuffle_keys FROM lines JOIN parents USING (part, line_no)
    WHERE shuffle_keys IS NOT NULL
    UNION
    SELECT part, parent_no, fed.shuffle_keys
    FROM fed JOIN lines USING (part, line_no) JOIN parents USING (part, line_no)
    WHERE NOT ends_with(operator_name, 'Exchange')
)
SELECT app_id, attempt_id, execution_id, shuffle_keys, count(*) AS shuffle_count, count(fed.line_no) AS redundant_count
FROM lines LEFT JOIN fed USING (part, line_no, shuffle_keys)
GROUP BY ALL
HAVING redundant_count > 0
