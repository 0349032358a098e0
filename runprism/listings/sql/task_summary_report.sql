WITH shown AS (
    SELECT *, metric LIKE '%bytes%' OR metric IN ('result_size', 'peak_execution_memory') AS is_size,
        regexp_extract(metric, '^(.*)_(bytes|records)$', 1) AS flow
    FROM {{task_quantiles}}
    QUALIFY flow = '' OR bool_or(is_size AND greatest(p5, p25, p50, p75, p95) > 0)
        OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt_id, flow)
)
SELECT app_id, attempt_id, stage_id, stage_attempt_id, metric,
    texts[1] AS p5, texts[2] AS p25, texts[3] AS p50, texts[4] AS p75, texts[5] AS p95
FROM (SELECT *, [if(is_size, {{size_text: n}}, n::VARCHAR) FOR n IN [p5, p25, p50, p75, p95]] AS texts FROM shown)
