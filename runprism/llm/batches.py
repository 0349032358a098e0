"""Utilities for passing Arrow data to NumPy code in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from runprism.llm.ragged import stretches

# Intermediate arrays use tens of bytes per byte of text. This size keeps them in the CPU cache.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `target_bytes` each, without splitting any text."""
    return stretches(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` of data in `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[column], target_bytes)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until each has at least `min_rows` rows. The last may be smaller."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            combined = pa.concat_batches(pending)
            pending = []
            row_count = 0
            yield combined
    if row_count:
        yield pa.concat_batches(pending)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of the `text` column in an Arrow UDF. No other column leaves the JVM."""

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, target_bytes):
                yield func(texts[row_slice])
        # Python workers are reused across tasks and would otherwise retain this memory while idle.
        pa.default_memory_pool().release_unused()

    return map_slices("text")
