WITH node_lines AS (
    SELECT app_id, attempt_id, execution_id,
        string_agg(printf(E'  n%d [label="%s (#%d)"];\n', node_id, if(length(label) > 80, label[:77] || '...', label),
            node_id),
                   '' ORDER BY place) AS node_text
    FROM (SELECT *, replace(coalesce(node_name, 'node_' || node_id), '"', '\"') AS label FROM {{plan_nodes}})
    GROUP BY ALL
), edge_lines AS (
    SELECT app_id, attempt_id, execution_id,
        string_agg(printf(E'  n%d -> n%d;\n', from_id, to_id), '' ORDER BY place) AS edge_text
    FROM {{plan_edges}} GROUP BY ALL
)
SELECT app_id, attempt_id, execution_id,
    concat('digraph "SQL ', execution_id, E'" {\n  rankdir=TB;\n',
           E'  node [shape=box, style="rounded,filled", fillcolor="#e8f4fd", fontname="Helvetica", fontsize=10];\n',
           E'  edge [color="#666666"];\n\n', node_text, E'\n', edge_text, '}') AS dot_text
FROM {{current_executions}}
LEFT JOIN node_lines USING (app_id, attempt_id, execution_id)
LEFT JOIN edge_lines USING (app_id, attempt_id, execution_id)
