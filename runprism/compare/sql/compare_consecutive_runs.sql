SELECT candidate_app_id, baseline_app_id, count(*) AS query_count, sum(b.ms)::BIGINT AS baseline_total_ms,
    sum(c.ms)::BIGINT AS candidate_total_ms, baseline_total_ms / candidate_total_ms AS overall_speedup,
    geomean(b.ms / c.ms) AS geomean_speedup, count(*) FILTER (b.ms / c.ms > 1.05) AS improved_count,
    count(*) FILTER (b.ms / c.ms < 0.95) AS regressed_count,
    query_count - improved_count - regressed_count AS neutral_count
FROM {{consecutive_run_pairs}}
JOIN {{latest_query_times}} b ON b.app_id = baseline_app_id
JOIN {{latest_query_times}} c ON c.app_id = candidate_app_id AND c.query_name = b.query_name
GROUP BY candidate_app_id, baseline_app_id
