WITH parents AS (
    SELECT app_id, attempt_id, 'job' AS kind, job_id AS parent_id,
        coalesce(list_sort(list_distinct(stage_ids)), []) AS child_ids
    FROM {{current_jobs}}
    UNION ALL SELECT app_id, attempt_id, 'sql', execution_id, job_ids FROM {{sql_job_ids}}
), known AS (
    SELECT app_id, attempt_id, 'job' AS kind, list(stage_id) AS ids FROM {{current_stages}} GROUP BY ALL
    UNION ALL SELECT app_id, attempt_id, 'sql', list(job_id) FROM {{current_jobs}} GROUP BY ALL
), checked AS (
    SELECT parents.*, [id FOR id IN child_ids IF NOT list_contains(coalesce(ids, []), id)] AS missing_ids
    FROM parents LEFT JOIN known USING (app_id, attempt_id, kind)
)
SELECT app_id, attempt_id, kind, parent_id, child_ids, len(child_ids) - len(missing_ids) AS found_count, missing_ids,
    CASE WHEN child_ids = [] THEN 'none_referenced' WHEN missing_ids = child_ids THEN 'none_found'
         WHEN missing_ids = [] THEN 'complete' ELSE 'partial' END AS coverage
FROM checked
