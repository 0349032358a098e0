WITH spellings (metric, paths) AS (
    SELECT name, [name] FROM unnest([
        'duration', 'executorRunTime', 'jvmGcTime', 'schedulerDelay', 'executorDeserializeTime', 'resultSize',
        'peakExecutionMemory', 'memoryBytesSpilled', 'diskBytesSpilled']) AS names (name)
    UNION ALL VALUES
        ('inputBytes', ['inputMetrics.bytesRead']), ('inputRecords', ['inputMetrics.recordsRead']),
        ('outputBytes', ['outputMetrics.bytesWritten']), ('outputRecords', ['outputMetrics.recordsWritten']),
        ('shuffleReadBytes', ['shuffleReadMetrics.readBytes', 'shuffleReadMetrics.localBytesRead']),
        ('shuffleReadRecords', ['shuffleReadMetrics.readRecords', 'shuffleReadMetrics.recordsRead']),
        ('shuffleWriteBytes', ['shuffleWriteMetrics.writeBytes', 'shuffleWriteMetrics.bytesWritten']),
        ('shuffleWriteRecords', ['shuffleWriteMetrics.writeRecords', 'shuffleWriteMetrics.recordsWritten'])
), listed AS (
    SELECT *, split_part(resource, '/', 2)::BIGINT AS stage_id,
        split_part(resource, '/', 3)::BIGINT AS stage_attempt_id,
        unnest((body -> 'quantiles')::DOUBLE[]) AS quantile,
        generate_subscripts(body -> '$.quantiles[*]', 1) - 1 AS slot
    FROM {{good_responses}} WHERE resource LIKE '%/taskSummary'
), chosen AS (
    SELECT * FROM listed WHERE quantile IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, attempt_id, stage_id, stage_attempt_id, quantile ORDER BY age,
        slot) = 1
), spelled AS (
    SELECT *, [path FOR path IN paths IF json_exists(body, '$.' || path)][1] AS path FROM chosen, spellings
)
SELECT app_id, attempt_id, stage_id, stage_attempt_id, metric, quantile,
    (body ->> printf('$.%s[%d]', path, slot))::DOUBLE + if(
        path LIKE '%localBytesRead', (body ->> printf('$.shuffleReadMetrics.remoteBytesRead[%d]', slot))::DOUBLE, 0)
        AS metric_value
FROM spelled
WHERE metric_value IS NOT NULL
