"""Minimum-cost conversation repair, so that user and assistant turns alternate after an optional system turn.

Turns are range-partitioned, sorted and split into bounded-length segments, which spreads a long conversation
across tasks. Each of its segments is reduced to a small min-plus matrix. Only these matrices are combined to
resolve the boundary states, after which each segment reconstructs its own edits. See `role_runs`.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, spark_partition_id, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from runprism.functions.columns import literal, lookup, named_exprs, with_columns
from runprism.llm import role_runs
from runprism.llm.frames import settle
from runprism.llm.role_runs import EditCosts, RunPlanner
from runprism.operators.joins import skew_safe_join
from runprism.operators.ranking import first_rows, over, sum_before
from runprism.workers import iter_record_batches

SEGMENT_TURNS = 1024

_FAULTS = {
    "blank": role_runs.BLANK,
    "duplicate": role_runs.DUPLICATE,
    "truncated": role_runs.TRUNCATED,
}
_SEGMENTS_PER_BATCH = 256


def _map_with_planner(
    func: Callable, costs: EditCosts, return_ddl: str, column: Column
) -> Column:
    """Apply `func(planner, value)` to each value in `column`. Each task reuses one planner and its cached matrix powers."""
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply_planner(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        planner = RunPlanner(costs)
        for batch in batches:
            for start in range(0, len(batch), _SEGMENTS_PER_BATCH):
                values = batch.slice(start, _SEGMENTS_PER_BATCH).to_pylist()
                yield pa.array([func(planner, value) for value in values], arrow_type)

    return apply_planner(column)


def _route_segments(planner: RunPlanner, segments: list[dict]) -> list[tuple]:
    boundary_states = planner.borders([segment["crossing"] for segment in segments])
    return [
        (segment["first_place"], *boundary_states[i : i + 2])
        for i, segment in enumerate(segments)
    ]


def _plan_segment(planner: RunPlanner, segment: dict) -> tuple:
    symbols = segment["symbols"]
    entry_state = segment["entry"] or role_runs.START
    cost, audit = planner.plan(symbols, entry_state, segment["leave"])
    return cost, audit, role_runs.steps(symbols, audit, entry_state)


def _with_content_digest(turns: DataFrame) -> DataFrame:
    filled = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, ' ') AS role", "coalesce(text, ' ') AS text"
    )
    return with_columns(
        filled, digest="unhex(sha2(concat(to_json(struct(conv_id, role)), text), 256))"
    )


def _with_faults(contents: DataFrame) -> DataFrame:
    """Add `fault` and drop `text`. `place` increases in sort order and is consecutive within a range partition."""
    sort_cols = ["conv_id", "turn", "role", "text", "origin"]
    partitioned = contents.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(*sort_cols)
    last_character = f"right(trim(TRAILING {literal(' \t\n\v\f\r')} FROM text), 1)"
    derived_cols = named_exprs(
        place="monotonically_increasing_id()", ending=last_character
    )
    indexed = settle(
        partitioned.sortWithinPartitions(*sort_cols).select(
            "conv_id", "digest", "turn", "role", *derived_cols
        )
    )
    duplicates = (
        indexed.groupBy("digest")
        .agg(*named_exprs(first_seen="min(place)", copies="count(*)"))
        .where("copies > 1")
    )
    fault = """CASE WHEN ending = '' THEN 'blank'
                    WHEN place > first_seen THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    return with_columns(
        skew_safe_join(indexed, duplicates, ["digest"], "left"), fault=fault
    )


def _group_into_segments(flagged_turns: DataFrame, length: int) -> DataFrame:
    role_code = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x')"
    symbol = (
        f"concat({role_code}, {lookup('fault', _FAULTS, literal(role_runs.SOUND))})"
    )
    turns = f"sort_array(collect_list(struct(place, {symbol} AS symbol, turn, role, fault, digest)))"
    return (
        flagged_turns.groupBy("conv_id", *named_exprs(segment=f"place DIV {length:d}"))
        .agg(*named_exprs(turns=turns))
        .selectExpr(
            "conv_id",
            "turns[0].place AS first_place",
            "array_join(turns.symbol, '') AS symbols",
            "turns",
        )
    )


@dataclass(frozen=True)
class ConversationRepair:
    """The minimum-cost repair plan for each conversation in a DataFrame of `conv_id`, `turn`, `role` and `text`.

    Rows are ordered by turn, nulls first, with ties broken by role and text. A null role or text is treated as a
    single space, and rows with a null `conv_id` form one conversation. Roles are identified by their first letter.
    Other columns are dropped, and empty input gives empty output.

    A row's fault is the first that applies: `blank` (only ASCII whitespace), `duplicate` (same role and text as an
    earlier row, including exact duplicate rows) or `truncated` (does not end in `.`, `!` or `?`). Blank and duplicate
    rows must be deleted. Other rows may be kept, deleted or assigned a new role, and empty turns may be inserted
    anywhere. Texts of any length are compared in full using SHA-256.
    """

    contents: DataFrame
    plans: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        costs: EditCosts | None = None,
        segment_turns: int = SEGMENT_TURNS,
    ) -> "ConversationRepair":
        """Plan repairs for `turns`. `segment_turns` limits the work per segment and does not affect the result."""
        costs = costs or EditCosts()
        if min(costs) < 0 or not costs.insert:
            raise ValueError(
                "no price may be negative, and an insert has to cost something"
            )
        contents = _with_content_digest(turns)
        segments = settle(_group_into_segments(_with_faults(contents), segment_turns))

        multi_segment_convs = (
            segments.groupBy("conv_id").count().where("count > 1").select("conv_id")
        )
        transition_matrix = _map_with_planner(
            RunPlanner.crossing,
            costs,
            "costs array<double>, ranks array<tinyint>",
            col("symbols"),
        )
        routes = _map_with_planner(
            _route_segments,
            costs,
            "array<struct<first_place bigint, entry int, leave int>>",
            col("parts"),
        )
        boundary_states = (
            skew_safe_join(segments, multi_segment_convs, ["conv_id"], "left_semi")
            .repartition("first_place")
            .withColumn("crossing", transition_matrix)
            .groupBy("conv_id")
            .agg(
                *named_exprs(
                    parts="sort_array(collect_list(struct(first_place, crossing)))"
                )
            )
            .select(inline(routes))
        )
        plan_schema = "cost bigint, audit string, steps array<struct<edit string, row int, new_role string>>"
        plan = _map_with_planner(
            _plan_segment, costs, plan_schema, struct("symbols", "entry", "leave")
        )
        plans = segments.join(boundary_states, "first_place", "left").withColumn(
            "plan", plan
        )
        return cls(contents, settle(plans.select(*segments.columns, "plan.*")))

    def edits(self) -> DataFrame:
        """Return one row per edit, with its zero-based `step`, one-letter code, source row and any `new_role`."""
        offsets = self.plans.select(
            "first_place",
            *named_exprs(
                offset=sum_before("length(audit)", ["conv_id"], "first_place")
            ),
        )
        return (
            self.plans.join(offsets, "first_place")
            .selectExpr(
                "conv_id",
                "offset",
                "posexplode(transform(steps, s -> struct(s, get(turns, s.row) AS used)))",
            )
            .selectExpr(
                "conv_id",
                "offset + pos AS step",
                "col.s.edit",
                "col.s.new_role",
                "col.used.*",
            )
            .drop("place", "symbol")
        )

    def repaired(self) -> DataFrame:
        """Return the repaired turns, with `step` as the sort key. Inserted turns have a null `turn` and empty text."""
        edits = with_columns(self.edits(), role="coalesce(new_role, role)").where(
            "edit != 'D'"
        )
        # Salt the null join keys of inserted turns to avoid skew. The salted keys match no text.
        salted = with_columns(
            edits, digest="coalesce(digest, binary(string(xxhash64(conv_id, step))))"
        )
        texts = first_rows(self.contents.select("digest", "text"), ["digest"], "digest")
        with_text = salted.join(texts, "digest", "left").fillna({"text": ""})
        return with_text.select("conv_id", "step", "turn", "role", "text", "edit")

    def report(self) -> DataFrame:
        """Summarize each conversation's fault counts, `illegal` role transitions, and edit `cost` and `audit`.

        `gaps` counts missing turn numbers and is null if the count overflows a bigint.
        """
        legal_pattern = literal("(?=s.u|u.a|a.u)")
        window = over(["conv_id"], "first_place")
        segment_stats = named_exprs(
            first_turn="turns[0].turn",
            least_turn="array_min(turns.turn)",
            last_turn="array_max(turns.turn)",
            numbers="size(array_distinct(array_compact(turns.turn)))",
            illegal=f"size(turns) - 1 - regexp_count(symbols, {legal_pattern})",
            first_symbol="left(symbols, 2)",
            last_symbol="right(symbols, 2)",
            **{
                fault: f"regexp_count(symbols, '{code}')"
                for fault, code in _FAULTS.items()
            },
        )
        segments = with_columns(
            self.plans.select(
                "conv_id", "first_place", "cost", "audit", *segment_stats
            ),
            continues_turn=f"lag(last_turn) {window} = first_turn",
            follows_illegally=f"concat(lag(last_symbol) {window}, first_symbol) NOT RLIKE {legal_pattern}",
        )
        gap_count = "CAST(max(last_turn) AS decimal(20)) - min(least_turn) + 1 - sum(numbers) + count_if(continues_turn)"
        return segments.groupBy("conv_id").agg(
            *named_exprs(
                gaps=f"try_cast(coalesce({gap_count}, 0) AS bigint)",
                **{fault: f"sum({fault})" for fault in _FAULTS},
                illegal="sum(illegal) + count_if(follows_illegally)",
                cost="sum(cost)",
                audit="array_join(sort_array(collect_list(struct(first_place, audit))).audit, '')",
            )
        )


def compute_transcript_digests(repaired: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each conversation's ordered `role:text` lines, without buffering the transcript."""
    schema = repaired.selectExpr("conv_id", "text AS repaired_sha256").schema
    arrow_schema = to_arrow_schema(schema)

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for conv_id, conv_rows in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(conv_rows)[1])
            for _, line in conv_rows:
                digest.update(b"\n" + line)
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    sorted_turns = repaired.repartition("conv_id").sortWithinPartitions(
        "conv_id", "step"
    )
    return sorted_turns.selectExpr(
        "conv_id", "binary(concat(role, ':', text)) AS line"
    ).mapInArrow(
        lambda batches: iter_record_batches(
            hash_transcripts(batches), arrow_schema, "repaired_sha256"
        ),
        schema,
    )


def audit_conversations(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return the `ConversationRepair` report with the digest of each repaired transcript.

    If `conv_ids` is given, report exactly those conversations. Any without turns get zero counts, an empty audit
    and the digest of an empty transcript.
    """
    repair = ConversationRepair.of(turns)
    report = repair.report()
    if conv_ids is not None:
        metric_cols = ["gaps", *_FAULTS, "illegal", "cost"]
        requested = skew_safe_join(
            conv_ids.select("conv_id").distinct(), report, ["conv_id"], "left"
        )
        zero_filled = with_columns(
            requested,
            **{name: f"IF(audit IS NULL, 0L, {name})" for name in metric_cols},
        )
        report = zero_filled.fillna({"audit": ""})
    with_digests = skew_safe_join(
        report, compute_transcript_digests(repair.repaired()), ["conv_id"], "left"
    )
    return with_digests.fillna({"repaired_sha256": hashlib.sha256().hexdigest()})
