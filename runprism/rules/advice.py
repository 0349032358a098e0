"""Recommended actions for findings. Each is one sentence, so rules can share it and reports can deduplicate it."""

from runprism.functions.columns import literal

SPLIT_SKEWED_JOINS = "Turn on spark.sql.adaptive.skewJoin.enabled so that oversized join partitions are split."
SALT_KEYS = "Salt or pre-aggregate the most frequent keys."
MORE_PARTITIONS = (
    "Raise spark.sql.shuffle.partitions so that each task handles less data."
)
FEWER_PARTITIONS = "Lower spark.sql.shuffle.partitions so that each task has enough data to be worth starting."
FINER_KEYS = "Partition by keys that spread the data more finely."
COALESCE_PARTITIONS = (
    "Let spark.sql.adaptive.coalescePartitions.enabled merge small partitions."
)
ENABLE_ADAPTIVE = "Run with spark.sql.adaptive.enabled set to true."
SHUFFLE_LESS = "Filter and aggregate before exchanges so that less data is shuffled."
KEEP_PARTITIONING = "Keep the earlier partitioning: drop the second repartition, or give both the same count."
SPECULATE = (
    "Set spark.speculation to true so that slow tasks are tried again elsewhere."
)
INSPECT_HOSTS = (
    "Inspect hosts with several stragglers for faulty hardware or competing workloads."
)

MORE_EXECUTOR_MEMORY = "Give executors more heap with spark.executor.memory."
LESS_EXECUTOR_MEMORY = "Cut spark.executor.memory to a little above the observed peak."
FEWER_CORES = "Lower spark.executor.cores so that fewer tasks share one heap."
BALANCE_MEMORY_AND_CORES = "Size executors at 4 to 8 GB of memory per core."
MORE_DRIVER_MEMORY = "Raise spark.driver.memory."
COLLECT_LESS = "Collect and broadcast less data."
USE_KRYO = "Set spark.serializer to org.apache.spark.serializer.KryoSerializer."
MATCH_EXECUTORS_TO_TASKS = "Hold no more executors than the widest stage has tasks for."
SMALLER_CLUSTER = "Request fewer executors or cores with spark.executor.instances and spark.executor.cores."
TUNE_ALLOCATION = (
    "Tune dynamic allocation to start fewer executors, with a lower "
    "spark.dynamicAllocation.executorAllocationRatio or a longer spark.dynamicAllocation.schedulerBacklogTimeout."
)

BROADCAST_MORE = "Broadcast small join sides with a hint or a higher spark.sql.autoBroadcastJoinThreshold."
BROADCAST_LESS = "Lower spark.sql.autoBroadcastJoinThreshold or drop the broadcast hint on large sides."
CHECK_BROADCAST_MEMORY = (
    "Check first that executors have room for a broadcast this large."
)
ADD_JOIN_CONDITION = (
    "Add an equality join condition so that not every pair of rows is examined."
)
JOIN_FILTER_VALUES = (
    "Replace long filter conditions with a join against a table of the values."
)
COMPACT_SOURCE = "Compact the source into files of about 128 MB."
REPARTITION_BY_KEY = "Repartition by the table's partition columns before writing."
REPARTITION_TO_COUNT = (
    "Repartition to one partition per 128 MB of output before writing."
)
FILTER_ON_LAYOUT = (
    "Filter on the columns that the table is partitioned, clustered or z-ordered by."
)
COLLECT_STATISTICS = "Collect table statistics with ANALYZE TABLE so that joins are planned from real sizes."
MERGE_ON_READ = "Switch tables that get small updates to merge-on-read."
LOCALISE_UPDATES = "Partition the table so that an update touches few of its files."
STAY_NATIVE = (
    "Rewrite the operators that fall back so that the native engine can run them."
)


def build_recommendation(*actions: str) -> str:
    """Concatenate actions into a single SQL string literal."""
    return literal(" ".join(actions))


def split_recommendation(recommendation: str) -> str:
    """Build an expression that splits a recommendation into an array of actions."""
    return f"split({recommendation}, '(?<=[.]) ')"
