WITH copies AS (
    SELECT log_id, seq, e ->> '/Block Updated Info/Block ID' AS block,
        e ->> '/Block Updated Info/Block Manager ID/Executor ID' AS executor_id,
        coalesce((e ->> '/Block Updated Info/Memory Size')::BIGINT, 0) AS in_memory,
        coalesce((e ->> '/Block Updated Info/Disk Size')::BIGINT, 0) AS on_disk
    FROM {{log_lines}} WHERE event_type = 'BlockUpdated' AND executor_id IS NOT NULL
        AND regexp_full_match(block, 'rdd_[0-9]+_[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY log_id, block, executor_id ORDER BY seq DESC) = 1
), drops AS (
    SELECT log_id, seq, e ->> 'RDD ID' AS rdd, e ->> 'Executor ID' AS executor_id
    FROM {{log_lines}} WHERE event_type IN ('UnpersistRDD', 'ExecutorRemoved')
), held AS (
    SELECT log_id, split_part(block, '_', 2)::BIGINT AS rdd_id, count(DISTINCT block) AS cached_partitions,
        count(DISTINCT executor_id) AS executor_count, sum(in_memory)::BIGINT AS memory_used,
        sum(on_disk)::BIGINT AS disk_used
    FROM copies c
    WHERE (in_memory > 0 OR on_disk > 0) AND NOT EXISTS (
        FROM drops d WHERE d.log_id = c.log_id AND d.seq > c.seq
            AND (d.rdd = split_part(block, '_', 2) OR d.executor_id = c.executor_id))
    GROUP BY ALL
), described AS (
    SELECT log_id, (info ->> 'RDD ID')::BIGINT AS rdd_id, arg_max(info, (seq, -place)) AS info
    FROM (SELECT *, unnest(e -> '$."Stage Info"."RDD Info"[*]') AS info,
              generate_subscripts(e -> '$."Stage Info"."RDD Info"[*]', 1) AS place
          FROM {{stage_events}} WHERE event_type = 'StageSubmitted')
    GROUP BY ALL
)
SELECT log_id, rdd_id, info ->> 'Name' AS rdd_name, (info ->> 'Number of Partitions')::BIGINT AS num_partitions,
    cached_partitions, executor_count, memory_used, disk_used
FROM held LEFT JOIN described USING (log_id, rdd_id)
