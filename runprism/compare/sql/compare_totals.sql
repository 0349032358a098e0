SELECT request_id, count(*) AS query_count, sum(baseline_ms)::BIGINT AS baseline_total_ms,
    sum(candidate_ms)::BIGINT AS candidate_total_ms, baseline_total_ms / candidate_total_ms AS overall_speedup,
    geomean(speedup) AS geomean_speedup, count(*) FILTER (status = 'IMPROVED') AS improved_count,
    count(*) FILTER (status = 'REGRESSED') AS regressed_count, count(*) FILTER (status = 'NEUTRAL') AS neutral_count
FROM {{compare_benchmark_runs}}
GROUP BY request_id
