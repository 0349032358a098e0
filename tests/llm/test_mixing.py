import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest

from runprism.llm import queries
from runprism.llm.mixing import mix_sources, tempered_weights
from runprism.llm.pfair import earliest_deadline_first, build_fair_schedule
from tests.llm.corpora import collect_by_id, make_documents_df, with_conflicting_columns
from tests.sessions import plan_text


def make_corpus_df(spark, source_sizes: dict):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return make_documents_df(
        spark,
        [
            (doc_id, "x" * (1 + doc_id % 9), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )


def largest_deviation(source_order: list[str], weights: dict[str, int]) -> Fraction:
    slot_counts = Counter()
    total_weight = sum(weights.values())
    max_deviation = 0
    for n_slots, scheduled_source in enumerate(source_order, 1):
        slot_counts[scheduled_source] += 1
        max_deviation = max(
            max_deviation,
            *(
                abs(slot_counts[source] * total_weight - weight * n_slots)
                for source, weight in weights.items()
            ),
        )
    return Fraction(max_deviation, total_weight)


@pytest.mark.parametrize("seed", range(10))
def test_sources_stay_within_one_block_of_target_share(seed):
    rng = random.Random(seed)
    shares = {"heavy": rng.randint(1, 200)} | {
        f"s{i}": rng.randint(1, 9) for i in range(3 * seed)
    }
    schedule = list(
        earliest_deadline_first(
            shares, range(2 * sum(shares.values())), dict.fromkeys(shares, 0)
        )
    )
    assert all(release <= slot < deadline for _, _, release, deadline, slot in schedule)
    assert largest_deviation([source for source, *_ in schedule], shares) < 1


def test_stream_follows_weights_until_a_source_is_exhausted(spark, like_a_cluster):
    docs_df = make_corpus_df(spark, {"web": 600, "books": 90, "code": 300, "spam": 5})
    rows = mix_sources(
        docs_df, {"web": 0.5, "books": 0.3, "code": 0.2, "absent": 4}, block_size=3
    ).collect()
    stream = sorted((row for row in rows if row.selected), key=lambda row: row.position)
    assert sorted(row.doc_id for row in rows) == list(range(995))
    assert Counter(row.source for row in stream) == {
        "web": 150,
        "books": 90,
        "code": 60,
    }
    assert [row.position for row in stream] == list(range(300))
    assert all(row.release <= row.slot < row.deadline for row in stream)
    assert (
        largest_deviation(
            [row.source for row in stream[::3]], {"web": 5, "books": 3, "code": 2}
        )
        < 1
    )


def test_small_source_is_repeated_across_epochs(spark):
    mixed_df = mix_sources(
        make_corpus_df(spark, {"web": 50, "books": 10}),
        {"web": 1, "books": 1},
        block_size=1,
        epochs=3,
    )
    selected_counts = Counter(
        (row.source, row.epoch) for row in mixed_df.filter("selected").collect()
    )
    assert selected_counts == {
        ("web", 0): 30,
        ("books", 0): 10,
        ("books", 1): 10,
        ("books", 2): 10,
    }


def test_blocks_can_be_measured_in_characters(spark):
    mixed_df = mix_sources(
        make_corpus_df(spark, {"a": 400, "b": 400}),
        {"a": 3, "b": 1},
        block_size=20,
        size="n_chars",
    )
    chars_by_source = dict(
        mixed_df.filter("selected").groupBy("source").sum("n_chars").collect()
    )
    assert abs(chars_by_source["a"] / 3 - chars_by_source["b"]) < 2 * 20


def test_documents_longer_than_a_block_are_contiguous_in_each_epoch(
    spark, like_a_cluster
):
    docs_df = make_corpus_df(spark, {"a": 300, "b": 40})
    rows = (
        mix_sources(docs_df, {"a": 2, "b": 1}, block_size=4, size="n_chars", epochs=3)
        .filter("selected")
        .collect()
    )
    schedule = earliest_deadline_first({"a": 2, "b": 1}, range(1000), {"a": 0, "b": 0})
    assert {
        (row.source, row.block, row.release, row.deadline, row.slot) for row in rows
    } <= set(schedule)

    small_source_rows = sorted(
        (row for row in rows if row.source == "b"), key=lambda row: row.position
    )
    assert [row.epoch for row in small_source_rows] == [0] * 40 + [1] * 40 + [2] * 40
    *start_offsets, total_chars = accumulate(
        (row.n_chars for row in small_source_rows[:40]), initial=0
    )
    expected = [
        epoch * (total_chars + -total_chars % 4) + start
        for epoch in range(3)
        for start in start_offsets
    ]
    assert [4 * row.block + row.position % 4 for row in small_source_rows] == expected


def test_text_column_is_shuffled_once_unless_pruned(spark, like_a_cluster):
    def count_text_shuffles(df) -> int:
        return len(
            re.findall(r"\) Exchange\nInput .*\btext#", plan_text(df, "formatted"))
        )

    mixed_df = mix_sources(make_corpus_df(spark, {"a": 40, "b": 40}))
    assert (
        count_text_shuffles(mixed_df),
        count_text_shuffles(mixed_df.drop("text")),
    ) == (1, 0)


def test_default_weights_downsample_only_dominant_sources(spark):
    source_sizes = {"hot": 360, "small": 38, "tiny": 1, None: 1}
    assert tempered_weights(source_sizes) == {
        "hot": 190,
        "small": 38,
        "tiny": 1,
        None: 1,
    }
    mixed_df = mix_sources(make_corpus_df(spark, source_sizes), block_size=1)
    assert Counter(
        row.source for row in mixed_df.filter("selected").collect()
    ) == tempered_weights(source_sizes)


@pytest.mark.parametrize("stretch_slots", [1, 7, 100])
def test_partitioned_schedule_matches_sequential_schedule(spark, stretch_slots):
    rng = random.Random(stretch_slots)
    shares = {
        f"s{i}": rng.choice([1, rng.randint(1, 9), rng.randint(1, 300)])
        for i in range(20)
    }
    schedule = sorted(
        map(tuple, build_fair_schedule(spark, shares, 3001, stretch_slots).collect()),
        key=lambda entry: entry[-1],
    )
    assert schedule == list(
        earliest_deadline_first(shares, range(3001), dict.fromkeys(shares, 0))
    )


def test_long_schedule_follows_weights_with_long_period(spark):
    shares = {"web": 700_000_001, "books": 299_990_003, "rare": 9_001, "rarer": 7}
    schedule = build_fair_schedule(spark, shares, 400_000).toArrow().sort_by("slot")
    assert schedule["slot"].to_pylist() == list(range(400_000))
    assert largest_deviation(schedule["source"].to_pylist(), shares) < 1


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_corpus_df(spark, {"a": 40, "b": 40})
    positions = collect_by_id(mix_sources(docs_df), "position")
    assert positions == collect_by_id(mix_sources(docs_df.repartition(5)), "position")
    assert positions != collect_by_id(mix_sources(docs_df, seed=1), "position")


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark):
    rows = [
        (None, None, None, None),
        (1, "", "en", ""),
        (2, "y" * 2_000_000),
        (2, "y" * 2_000_000),
    ]
    mixed_rows = mix_sources(
        with_conflicting_columns(make_documents_df(spark, rows)), block_size=1
    ).collect()
    assert sorted((row.position, row.plan, row.offset) for row in mixed_rows) == [
        (n, "extra", "extra") for n in range(4)
    ]
    assert mix_sources(make_documents_df(spark, [])).collect() == []
    assert collect_by_id(
        mix_sources(make_documents_df(spark, [(1, "x")]), weights={}), "selected"
    ) == {1: False}


def test_schedule_matches_brute_force_earliest_deadline_first(spark, like_a_cluster):
    weights = {"a": Fraction(1, 2), "b": Fraction(5, 16), "c": Fraction(3, 16)}
    block_counts = dict.fromkeys(weights, 0)
    expected = []
    for slot in range(96):
        eligible_sources = [
            source
            for source, weight in weights.items()
            if math.floor(block_counts[source] / weight) <= slot
        ]
        deadline, source = min(
            (math.ceil((block_counts[source] + 1) / weights[source]), source)
            for source in eligible_sources
        )
        expected += [
            (
                slot,
                source,
                block_counts[source],
                math.floor(block_counts[source] / weights[source]),
                deadline,
            )
        ] * 2
        block_counts[source] += 1
    mixed_df = mix_sources(
        make_corpus_df(spark, {"a": 200, "b": 60, "c": 90}),
        {"a": 8, "b": 5, "c": 3},
        block_size=2,
    )
    schedule_df = (
        mixed_df.filter("selected")
        .orderBy("position")
        .select("slot", "source", "block", "release", "deadline")
    )
    assert list(map(tuple, schedule_df.collect())) == expected


def test_sample_mixture_includes_all_documents_and_follows_target_weights(
    spark, sample
):
    rows = queries.source_mixture(spark, sample).collect()
    weights = {row.source: row.target_weight for row in rows}
    source_order = [
        source
        for _, source in sorted(
            {(row.slot, row.source) for row in rows if row.selected}
        )
    ]
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == spark.read.parquet(f"{sample}/documents.parquet").count()
    )
    assert all(
        abs(source_order[:n_slots].count(source) - weight * n_slots) < 1
        for n_slots in range(len(source_order) + 1)
        for source, weight in weights.items()
    )
