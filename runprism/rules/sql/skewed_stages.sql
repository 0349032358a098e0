SELECT *, max_ms / p50_ms AS max_ratio, if(skew_ratio > 10, 'severe', 'moderate') AS level
FROM {{stage_durations}}
WHERE skew_ratio > 3
