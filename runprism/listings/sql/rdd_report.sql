SELECT app_id, attempt_id, (document ->> 'id')::BIGINT AS rdd_id, coalesce(left(document ->> 'name', 35), '') AS title,
    coalesce(document ->> 'storageLevel', '') AS storage_level,
    coalesce(document ->> 'numCachedPartitions', '0') || '/' || coalesce(document ->> 'numPartitions', '0')
        AS partitions_text,
    {{size_text: (document ->> 'memoryUsed')::BIGINT}} AS memory_text,
    {{size_text: (document ->> 'diskUsed')::BIGINT}} AS disk_text,
    coalesce(json_array_length(document, '$.dataDistribution'), json_array_length(document, '$.partitions'), 0)::BIGINT
        AS distribution_entries
FROM {{response_documents}}
WHERE resource = 'storage/rdd' AND (document ->> 'id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id, attempt_id, rdd_id ORDER BY age, place) = 1
