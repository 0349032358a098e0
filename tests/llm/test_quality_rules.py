import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from runprism.llm import queries
from runprism.llm.quality_rules import (
    RULES,
    compute_signals,
    evaluate_documents,
    filter_passing_documents,
    fit_limits,
)
from runprism.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.sessions import plan_text


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def with_symbols(text: str) -> str:
    return text.replace(" ", "* ")


def test_signals_match_brute_force_without_python_udfs_or_shuffles(spark):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n x\nx\n \n \nx\r",
    ]
    texts.append(" ".join(random_words(rng, 300_000, vocabulary=200)))
    texts += [
        "".join(rng.choices(["a", "B", "é", "#", "<", " ", " ", "\n", "\t"], k=size))
        for size in range(150)
    ]
    signals_df = compute_signals(make_documents_df(spark, enumerate(texts)))
    counts = collect_by_id(
        signals_df,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert counts == dict(enumerate(map(brute_force, texts)))
    assert not re.search("Python|Pandas|Arrow|Exchange", plan_text(signals_df))


def test_base_check_boundary_values(spark):
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:16],
    ]
    base_failed_by_id = collect_by_id(
        evaluate_documents(make_documents_df(spark, enumerate(map(" ".join, texts)))),
        "base_failed",
    )
    assert base_failed_by_id == {0: True, 1: False, 2: False, 3: True}


def test_limits_are_fitted_per_group_with_fallback_for_small_groups(
    spark, like_a_cluster
):
    rng = random.Random(11)
    news_rows = [(doc_id, prose(rng, 120), "en", "news") for doc_id in range(300)]
    forum_rows = [
        (doc_id, with_symbols(prose(rng, 120)), "en", "forum")
        for doc_id in range(300, 335)
    ]
    unlabelled_rows = [
        (doc_id, with_symbols(prose(rng, 120)), None, None)
        for doc_id in range(400, 435)
    ]
    symbol_text = with_symbols(prose(rng, 120))
    injected_rows = [
        (-1, symbol_text, "en", "news"),
        (-2, symbol_text, "en", "rare"),
        (-3, symbol_text, "xx", "rare"),
    ]
    injected_rows += [
        (-4, symbol_text, None, "rare"),
        (-5, prose(rng, 120).upper(), "en", "news"),
    ]
    injected_rows += [(-6, " ".join(f"{i:030d}" for i in range(60)), "en", "news")]
    repeated_line_cases = (
        (-7, "Menu\n"),
        (-8, "".join(f"Menu\n{prose(rng, 1)}\nMenu\n" for _ in range(15))),
    )
    injected_rows += [
        (doc_id, f"Menu\n{prose(rng, 120).replace('\n', ' ')}\n{suffix}", "en", "news")
        for doc_id, suffix in repeated_line_cases
    ]
    docs_df = make_documents_df(
        spark, news_rows + forum_rows + unlabelled_rows + injected_rows
    )
    evaluated_df = evaluate_documents(docs_df)
    assert collect_by_id(evaluated_df.where("NOT kept"), "failed_rules") == {
        -1: ["symbols"],
        -2: ["symbols"],
        -3: ["symbols"],
        -5: ["capitals"],
        -6: ["word_length"],
        -8: ["repeated_lines"],
    }
    assert (
        filter_passing_documents(docs_df, evaluated_df).count() == docs_df.count() - 6
    )


def exact_limits(values: list[float], rule) -> tuple[float, float]:
    q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
    outlier_distance = 3 * max(q3 - q1, rule.margin)
    inliers = [
        value
        for value in values
        if q1 - outlier_distance <= value <= q3 + outlier_distance
    ]
    p01, median, p99 = np.quantile(inliers, [0.01, 0.5, 0.99], method="inverted_cdf")
    return (
        2 * p01 - median - rule.margin if rule.can_be_too_low else -np.inf
    ), 2 * p99 - median + rule.margin


def test_limits_differ_between_groups_that_differ_only_in_their_tails(spark):
    tails = {"bare": [0] * 10, "some": [5] * 10, "many": [20] * 10, "junk": [300] * 10}
    rows = [
        ("en", source, count, 100)
        for source, tail in tails.items()
        for count in [0] * 90 + tail
    ]
    signals_df = spark.createDataFrame(
        rows, "lang string, source string, n_symbols bigint, n_words bigint"
    )
    limits_df = fit_limits(
        signals_df, {"symbols": RULES["symbols"]}, spreads=3, min_group=30
    )
    upper_limits = dict(limits_df.select("source", "limits.symbols.high").collect())
    assert upper_limits == pytest.approx(
        {"bare": 0.08, "some": 0.18, "many": 0.48, "junk": 0.08}
    )


def test_evaluation_matches_exact_quantile_reference(spark, sample):
    evaluated_df = evaluate_documents(
        read_table(spark, sample, "documents"), min_group=15
    ).where("NOT base_failed")
    rows = evaluated_df.selectExpr(
        "*", *(f"{rule.measure} AS {name}" for name, rule in RULES.items())
    ).collect()
    for lang, source in {(row["lang"], row["source"]) for row in rows}:
        language_rows = [row for row in rows if row["lang"] == lang]
        group_rows = [row for row in language_rows if row["source"] == source]
        baseline_rows = next(
            scope for scope in (group_rows, language_rows, rows) if len(scope) >= 15
        )
        limits = {
            name: exact_limits([row[name] for row in baseline_rows], rule)
            for name, rule in RULES.items()
        }
        for row in group_rows:
            assert row["failed_rules"] == [
                name
                for name, (low, high) in limits.items()
                if not low <= row[name] <= high
            ]
            assert row["kept"] == (not row["failed_rules"])


def test_handles_edge_cases_duplicate_rows_extra_columns_and_empty_input(spark):
    text = prose(random.Random(12), 100)
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(1, text), (1, text), (1, ""), (None, text, None, None), (2, None)]
        )
    )
    evaluated_df = evaluate_documents(docs_df)
    assert Counter((row.doc_id, row.kept) for row in evaluated_df.collect()) == Counter(
        [(1, True), (1, True), (1, False), (None, True), (2, False)]
    )
    assert [
        (row.text, row.kept)
        for row in filter_passing_documents(docs_df, evaluated_df).collect()
    ] == [(text, "extra")] * 3
    assert evaluate_documents(make_documents_df(spark, [])).collect() == []
    assert collect_by_id(
        evaluate_documents(make_documents_df(spark, [(1, "short")])), "kept"
    ) == {1: False}


def test_evaluation_agrees_with_quality_labels(spark, sample):
    evaluated_df = queries.quality_verdicts(spark, sample).where("n_words >= 50")
    labelled_df = evaluated_df.join(read_table(spark, sample, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.05
