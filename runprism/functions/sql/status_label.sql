CASE WHEN upper($1) IN ('SUCCEEDED', 'COMPLETED', 'COMPLETE') THEN '✓'
     WHEN upper($1) = 'RUNNING' THEN '▶'
     WHEN upper($1) = 'FAILED' THEN '✗'
     WHEN upper($1) IN ('KILLED', 'SKIPPED') THEN '⊘'
     WHEN upper($1) = 'PENDING' THEN '○'
     WHEN upper($1) = 'ACTIVE' THEN '●'
     WHEN $1 IS NULL OR upper($1) = 'UNKNOWN' THEN '?'
     ELSE ' ' END || ' ' || coalesce($1, 'UNKNOWN')
