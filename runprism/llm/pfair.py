"""Proportionate-fair (Pfair) scheduling for interleaving sources, following Baruah et al. (1996).

Block j (zero-based) of a source with weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w).
Each slot takes the released block with the earliest deadline, so after t slots every source is less than one
block away from its target of w * t. Weights are integer `shares` of their sum, so there is no rounding error.

Tasks schedule segments of slots independently. A segment's only initial state is which sources are ahead, meaning
they have scheduled a block before it is due. A first pass computes that state, so the result matches a sequential run.
"""

import heapq
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

Shares = Mapping[str, int]

_SCHEDULE_ENTRY_TYPE = pa.struct(
    {
        "source": pa.string(),
        **dict.fromkeys(["block", "release", "deadline", "slot"], pa.int64()),
    }
)
_EARLY_BLOCK_TYPE = pa.struct({"deadline": pa.int64(), "source": pa.string()})
_SIMULATION_SCHEMA = pa.schema(
    {"start": pa.int64(), "end": pa.int64(), "early": pa.list_(_EARLY_BLOCK_TYPE)}
)
_ENTRIES_PER_BATCH = 10_000
# Segment length grows with the stream to keep the number of segments times sources within this limit.
_MAX_SEGMENT_STATES = 1 << 19


def _deadline(block: int, share: int, period: int) -> int:
    return -(-(block + 1) * period // share)


def earliest_deadline_first(
    shares: Shares, slots: range, scheduled_counts: Mapping[str, int]
) -> Iterator[tuple]:
    """Yield (source, block, release, deadline, slot), resuming from `scheduled_counts`. Break ties by source name."""
    period = sum(shares.values())
    unreleased = sorted(
        (block * period // shares[source], source, block)
        for source, block in scheduled_counts.items()
    )
    released = []
    for slot in slots:
        while unreleased and unreleased[0][0] <= slot:
            release, source, block = heapq.heappop(unreleased)
            heapq.heappush(
                released,
                (_deadline(block, shares[source], period), source, block, release),
            )
        if released:
            deadline, source, block, release = heapq.heappop(released)
            yield source, block, release, deadline, slot
            heapq.heappush(
                unreleased, ((block + 1) * period // shares[source], source, block + 1)
            )


def _count_due_blocks(shares: Shares, slot: int) -> dict[str, int]:
    period = sum(shares.values())
    return {source: slot * share // period for source, share in shares.items()}


def _count_released_blocks(shares: Shares, slot: int) -> dict[str, int]:
    period = sum(shares.values())
    return {source: -(-slot * share // period) for source, share in shares.items()}


def _simulate_segments(
    batches: Iterator[pa.RecordBatch], shares: Shares, length: int, slots: int
) -> Iterator[pa.RecordBatch]:
    """Simulate each segment as if all earlier releases were scheduled, and list the blocks that are early at its end."""
    period = sum(shares.values())
    for start in (start for batch in batches for start in batch["id"].to_pylist()):
        end, scheduled_counts = min(start + length, slots), _count_released_blocks(
            shares, start
        )
        entries = earliest_deadline_first(shares, range(start, end), scheduled_counts)
        scheduled_counts = scheduled_counts | {
            source: block + 1 for source, block, *_ in entries
        }
        due_counts = _count_due_blocks(shares, end)
        early_blocks = sorted(
            (_deadline(due_counts[source], shares[source], period), source)
            for source in due_counts
            if scheduled_counts[source] > due_counts[source]
        )
        yield pa.record_batch(
            [[start], [end], [early_blocks]], schema=_SIMULATION_SCHEMA
        )


def _resolve_segment_states(
    simulations: Iterable[tuple], shares: Shares
) -> Iterator[tuple[int, int, list[str]]]:
    """Yield each segment's start, end and the sources that are ahead at its start, in order.

    Pending blocks displace a simulation's early blocks, latest deadline first, until all fit in the elapsed slots.
    """
    ahead = set()
    for start, end, early_blocks in simulations:
        yield start, end, [source for _, source in ahead]
        ahead &= set(early_blocks)
        spare_slots = end - sum(_count_due_blocks(shares, end).values()) - len(ahead)
        ahead.update(
            [block for block in early_blocks if block not in ahead][:spare_slots]
        )


def _schedule_segments(
    batches: Iterator[pa.RecordBatch], shares: Shares
) -> Iterator[pa.RecordBatch]:
    for segment in (segment for batch in batches for segment in batch.to_pylist()):
        scheduled_counts = _count_due_blocks(shares, segment["start"])
        for source in segment["ahead"]:
            scheduled_counts[source] += 1
        entries = earliest_deadline_first(
            shares, range(segment["start"], segment["end"]), scheduled_counts
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, _SCHEDULE_ENTRY_TYPE)
            )


def build_fair_schedule(
    spark: SparkSession, shares: Shares, slots: int, segment_slots: int = 1 << 14
) -> DataFrame:
    """Return `source`, `block`, `release`, `deadline` and `slot` for the first `slots`, independent of `segment_slots`."""
    length = max(segment_slots, -(-slots * len(shares) // _MAX_SEGMENT_STATES))
    simulate = partial(_simulate_segments, shares=shares, length=length, slots=slots)
    simulations = spark.range(0, slots, length).mapInArrow(
        simulate, from_arrow_schema(_SIMULATION_SCHEMA)
    )
    initial_states = list(
        _resolve_segment_states(sorted(simulations.collect()), shares)
    )
    segments = spark.createDataFrame(
        initial_states, "start bigint, end bigint, ahead array<string>"
    )
    return segments.mapInArrow(
        partial(_schedule_segments, shares=shares),
        from_arrow_schema(pa.schema(_SCHEDULE_ENTRY_TYPE)),
    )
