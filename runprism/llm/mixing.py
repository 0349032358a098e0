"""Interleave sources so that every segment of the training stream matches the target weights.

Each source is randomly partitioned into bands, which are sorted and split into blocks independently. The Pfair
schedule entries are co-partitioned with the bands, so the documents are shuffled only once. After any number of
slots, every source is less than one block away from its target share.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from runprism.llm.frames import deterministic_rand, unique_column_name
from runprism.llm.pfair import build_fair_schedule

MAX_SOURCES = 10_000


def _source() -> Column:
    return coalesce("source", lit(""))


def _document_size(size: str | None) -> Column:
    return lit(1) if size is None else greatest(col(size).cast("bigint"), lit(1))


def count_blocks(
    docs: DataFrame, block_size: int, size: str | None = None
) -> dict[str, int]:
    """Return the number of blocks per source, including any partial final block."""
    totals = (
        docs.groupBy(_source()).agg(F.sum(_document_size(size))).take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them into broader ones"
        )
    return {source: -(-total // block_size) for source, total in totals}


def tempered_weights(
    block_counts: Mapping[str, int], exponent: float = 0.5
) -> dict[str, int]:
    """Return weights proportional to source size up to the mean size, and to size ** exponent above it.

    This downweights dominant sources and, unlike plain temperature sampling, never requires upsampling small ones.
    """
    mean = sum(block_counts.values()) / max(len(block_counts), 1)
    return {
        source: min(count, math.ceil(mean * (count / mean) ** exponent))
        for source, count in block_counts.items()
    }


def _to_integer_shares(weights: Mapping[str, float]) -> dict[str, int]:
    """Scale the weights to integers, preserving the exact ratios of their decimal representations."""
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    return {source: int(weight * scale) for source, weight in exact_weights.items()}


def _schedule_by_band(
    doc_sizes: DataFrame, schedule: DataFrame, block_size: int, epochs: int
) -> DataFrame:
    """Return `band` and `turn` (the schedule entry) for every block that overlaps the band in any epoch.

    Each entry includes the band's `start`, the total size of the source's earlier bands. Unused blocks have a null slot.
    """
    totals = doc_sizes.groupBy("band").agg(F.sum("amount").alias("amount"))
    spans = totals.withColumn(
        "end",
        F.sum("amount").over(Window.partitionBy("band.source").orderBy("band.number")),
    )
    band_blocks = spans.selectExpr(
        "band",
        "end - amount AS start",
        f"explode(sequence((end - amount) DIV {block_size:d}, (end - 1) DIV {block_size:d})) AS first_use",
    )
    block_ids = expr(f"sequence(first_use, {epochs:d} * band.blocks - 1, band.blocks)")
    epoch_blocks = band_blocks.select(
        "band", "start", "band.source", explode(block_ids).alias("block")
    )
    entry = struct("start", "block", "release", "deadline", "slot").alias("turn")
    return epoch_blocks.join(schedule, ["source", "block"], "left").select(
        "band", entry
    )


def _assign_block_schedule(
    docs: DataFrame,
    band_col: str,
    sort_col: str,
    schedule: DataFrame,
    block_size: int,
    epochs: int,
) -> DataFrame:
    """Sort each band by `sort_col` and add the schedule entry of the block in which each document starts.

    Joining on block would shuffle the documents again. Instead, the entries are unioned in with a null sort key,
    so they sort first in their band, and window functions propagate them to the documents within that band.
    """
    entry_col, offset_col, epoch_col = (
        unique_column_name(docs, prefix) for prefix in ("turn", "offset", "pass_no")
    )
    doc_sizes = docs.select(col(band_col).alias("band"), f"{sort_col}.amount")
    band_schedule = _schedule_by_band(doc_sizes, schedule, block_size, epochs).toDF(
        band_col, entry_col
    )
    combined = docs.unionByName(band_schedule, allowMissingColumns=True)

    doc_size = col(f"{sort_col}.amount")
    is_document = col(sort_col).isNotNull()
    running_window = (
        Window.partitionBy(band_col)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = combined.withColumn(
        offset_col,
        first(f"{entry_col}.start").over(running_window)
        + F.sum(doc_size).over(running_window)
        - doc_size,
    )
    with_epochs = with_offsets.withColumn(
        epoch_col, explode(sequence(lit(0), when(is_document, epochs - 1).otherwise(0)))
    )

    block = expr(
        f"coalesce({entry_col}.block, {epoch_col} * {band_col}.blocks + `{offset_col}` DIV {block_size:d})"
    )
    with_entries = with_epochs.withColumn(
        entry_col,
        first(entry_col, ignorenulls=True).over(Window.partitionBy(band_col, block)),
    )
    schedule_columns = {
        "epoch": col(epoch_col),
        **{
            name: col(f"{entry_col}.{name}")
            for name in ("block", "release", "deadline", "slot")
        },
        "position": col(f"{entry_col}.slot") * block_size
        + col(offset_col) % block_size,
        "selected": col(f"{entry_col}.slot").isNotNull(),
    }
    return (
        with_entries.filter(is_document)
        .withColumns(schedule_columns)
        .drop(entry_col, offset_col, epoch_col)
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_size: int = 4,
    size: str | None = None,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Schedule the longest mixture that matches `weights` using at most `epochs` passes over each source.

    A block holds `block_size` documents, or `block_size` units of the `size` column (such as a token count), in
    which case a document belongs to the block where it starts. Weights default to `tempered_weights`.

    Adds `target_weight`, `epoch`, `block`, the block's `release`, `deadline` and `slot`, the document's `position`
    in the stream, and `selected`. Every row is returned once, plus once for each later epoch that uses it. Rows
    beyond their source's share, or from a source without a positive weight, are not selected and have a null slot.

    A null source is treated as ''. Weights of sources with no documents are redistributed. Texts and ids may be
    null and only seed the ordering; duplicate rows are treated as separate documents. A size that is null or
    below 1 counts as 1. Deadline ties are broken by ascending source name. Texts are never split or truncated.
    Empty input gives empty output.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be at least 1")
    block_counts = count_blocks(docs, block_size, size)
    source_weights = tempered_weights(block_counts) if weights is None else weights
    shares = _to_integer_shares(
        {
            source: source_weights[source]
            for source in block_counts
            if source_weights.get(source, 0) > 0
        }
    )
    total_shares = max(sum(shares.values()), 1)
    slots = min(
        (
            epochs * block_counts[source] * total_shares // share
            for source, share in shares.items()
        ),
        default=0,
    )

    spark = docs.sparkSession
    plan_col, band_col, sort_col = (
        unique_column_name(docs, prefix) for prefix in ("plan", "band", "ticket")
    )
    plans = [
        (source, count, shares.get(source, 0) / total_shares)
        for source, count in block_counts.items()
    ]
    plans = spark.createDataFrame(plans, "source string, blocks bigint, weight double")
    with_plan = docs.join(
        broadcast(plans.select(struct("*").alias(plan_col))),
        _source() == col(f"{plan_col}.source"),
    )

    random_value = deterministic_rand(lit(seed), "doc_id", "text")
    band_number = floor(random_value * ceil(sqrt(f"{plan_col}.blocks"))).alias("number")
    assignment_columns = {
        band_col: struct(f"{plan_col}.source", f"{plan_col}.blocks", band_number),
        sort_col: struct(random_value, "doc_id", _document_size(size).alias("amount")),
        "target_weight": col(f"{plan_col}.weight"),
    }
    schedule = build_fair_schedule(spark, shares, slots)
    scheduled_docs = _assign_block_schedule(
        with_plan.withColumns(assignment_columns).drop(plan_col),
        band_col,
        sort_col,
        schedule,
        block_size,
        epochs,
    )
    return scheduled_docs.filter("selected OR epoch = 0").drop(band_col, sort_col)
