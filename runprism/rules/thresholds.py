"""Thresholds that trigger the diagnostic rules. All comparisons are strict."""

from dataclasses import dataclass

from runprism.functions.units import GB, MB, TB


@dataclass(frozen=True)
class Thresholds:
    # Task skew and stragglers, as multiples of the stage median.
    skew: float = 3
    severe_skew: float = 10
    straggler: float = 5
    straggler_input: float = 3
    stragglers_per_bad_host: int = 2

    # Fractions of task time.
    gc: float = 0.10
    severe_gc: float = 0.20
    fetch_wait: float = 0.10

    # Shuffles and partitions.
    shuffle_to_input: float = 2
    spilled_bytes: int = 0
    target_partition_bytes: int = 128 * MB
    min_partition_bytes: int = 64 * MB
    max_partition_bytes: int = 256 * MB
    huge_partition_bytes: int = 5 * GB
    tiny_partition_bytes: int = 16 * MB
    many_partitions: int = 100

    # Cluster sizing.
    min_gb_per_core: float = 4
    max_gb_per_core: float = 16
    idle_executors: float = 0.5
    idle_cores: float = 0.5
    low_heap_use: float = 0.70
    high_heap_use: float = 0.95
    heap_headroom: float = 1.2

    # Files, joins and filters.
    small_file_bytes: int = 3 * MB
    many_files: int = 100
    target_file_bytes: int = 128 * MB
    broadcast_bytes: int = GB
    cross_join_rows: int = 10_000_000_000
    filter_characters: int = 1000

    # A join side is a broadcast candidate if it is below `tiny_join_side_bytes`, or below the first size
    # of a `lopsided_joins` pair while the other side is above the second.
    tiny_join_side_bytes: int = 10 * MB
    lopsided_joins: tuple[tuple[int, int], ...] = (
        (100 * MB, 10 * GB),
        (GB, 300 * GB),
        (5 * GB, TB),
    )

    # Table rewrites, as fractions of the table.
    replaced_files: float = 0.30
    changed_records: float = 0.30
    bulk_replaced_files: float = 0.60


DEFAULT_THRESHOLDS = Thresholds()
