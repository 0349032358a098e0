WITH hosts AS (
    SELECT host, count(duration) FILTER (status = 'SUCCESS') AS task_count,
        count(*) FILTER (status = 'FAILED') AS failed_count
    FROM {{current_tasks}} WHERE host IS NOT NULL GROUP BY host
), slow AS (
    SELECT host, count(*) AS stragglers, count(DISTINCT (app_id, attempt_id)) AS runs FROM {{rule_stragglers}}
        GROUP BY host
)
SELECT host, task_count, coalesce(stragglers, 0) AS straggler_count, coalesce(runs, 0) AS affected_runs, failed_count,
    straggler_count / task_count AS straggler_rate, row_number() OVER (ORDER BY straggler_rate DESC, host) AS row_no
FROM hosts LEFT JOIN slow USING (host)
WHERE task_count > 0
