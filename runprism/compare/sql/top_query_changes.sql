SELECT request_id, status,
    row_number() OVER (PARTITION BY request_id, status
                       ORDER BY if(status = 'REGRESSED', -delta_seconds, delta_seconds), query_name) AS row_no,
    query_name, speedup, delta_seconds
FROM (SELECT * EXCLUDE (row_no) FROM {{compare_benchmark_runs}} WHERE status <> 'NEUTRAL')
QUALIFY row_no <= 3
