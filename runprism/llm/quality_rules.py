"""Quality rules with adaptive limits per language and source, using only built-in Spark functions.

Typical values vary by group: German has long words, and a programming forum has many symbols. Each metric is
therefore compared with outlier fences set beyond the tails of the document's own group. Unlike a fixed percentile
cutoff, fences reject nothing from a group that has no outliers.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from runprism.functions.columns import named_exprs
from runprism.llm.frames import settle, unique_column_name
from runprism.llm.words import WHITE_SPACE
from runprism.operators.joins import skew_safe_join

_WINDOW_WORDS = 3
# Approximate quantiles have a rank error of at most 1 / _SKETCH_ACCURACY of a group's row count.
_SKETCH_ACCURACY = 10_000
_TAIL_FRACTION = 0.01
_SCOPES = """array(struct('group' AS level, lang, source),
                   struct('language' AS level, lang, NULL AS source),
                   struct('corpus' AS level, NULL AS lang, NULL AS source))"""


@dataclass(frozen=True)
class Rule:
    """A quality rule. `measure` is a SQL expression over the signal counts. `margin` widens the fitted limits, because
    in some groups no document has a symbol or a repeat, and a few occurrences should not make an outlier.
    """

    measure: str
    margin: float
    can_be_too_low: bool = False


RULES = {
    "word_length": Rule("word_chars / n_words", 1.0, can_be_too_low=True),
    "symbols": Rule("n_symbols / n_words", 0.08),
    "capitals": Rule("n_capital_words / n_words", 0.15),
    # Smooth the denominator so that a single repeated heading does not fail a four-line document.
    "repeated_lines": Rule("n_dup_lines / (n_lines + 5)", 0.2),
    "repeated_words": Rule("n_repeat_words / n_words", 0.15),
}


def _filter_duplicate_keys(sorted_col: str, key: Callable[[Column], Column]) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""
    return F.filter(
        sorted_col,
        lambda x, i: (key(x) == key(get(sorted_col, i - 1)))
        | (key(x) == key(get(sorted_col, i + 1))),
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add `repeats`: the start positions of the n-grams of `words` that occur more than once in the row.

    Each n-gram's hash (high bits) and position (low bits) are packed into an integer and sorted to find candidates.
    Only those few are then sorted and compared as text. Each array gets its own column to avoid recomputing it for
    every element.
    """

    def window_words(start: Column) -> list[Column]:
        return [get("words", start + offset) for offset in range(_WINDOW_WORDS)]

    def to_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *window_words(start)).alias("words"), start.alias("start")
        )

    starts = when(
        size("words") >= _WINDOW_WORDS, sequence(lit(0), size("words") - _WINDOW_WORDS)
    )
    packed_keys = transform(
        starts,
        lambda start: shiftleft(xxhash64(*window_words(start)), 32).bitwiseOR(start),
    )
    hashed = df.withColumn("hashed", sort_array(packed_keys))
    candidates = transform(
        _filter_duplicate_keys("hashed", lambda packed: shiftright(packed, 32)),
        to_ngram,
    )
    with_ngrams = hashed.withColumn("spelled", sort_array(candidates))
    return with_ngrams.withColumn(
        "repeats",
        _filter_duplicate_keys("spelled", lambda ngram: ngram["words"])["start"],
    )


def compute_signals(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source`, `text_hash` and the full-text counts used by the rules."""
    text = coalesce("text", lit(""))
    tokenized = docs.select(
        "doc_id",
        "lang",
        "source",
        xxhash64("text").alias("text_hash"),
        regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).alias("symbols"),
        regexp_count(text, lit(r"\p{Lu}{2,}")).alias("capital_words"),
    )
    repeated_positions = flatten(
        transform("repeats", lambda start: sequence(start, start + (_WINDOW_WORDS - 1)))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_capital_words": col("capital_words"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": coalesce(
            array_size(array_distinct(repeated_positions)), lit(0)
        ),
    }
    return _with_repeated_windows(tokenized).select(
        "doc_id",
        "lang",
        "source",
        "text_hash",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def fit_limits(
    signals: DataFrame, rules: Mapping[str, Rule], spreads: float, min_group: int
) -> DataFrame:
    """Fit `limits` for each `lang` and `source`: a lower and an upper limit per rule.

    The first pass estimates the quartiles and excludes values more than `spreads` interquartile ranges beyond them,
    so that outliers are not mistaken for a long tail. The second pass estimates the median and tail quantiles of the
    remaining values. Each limit extends past its tail quantile by the tail-to-median distance plus the rule's `margin`.

    Each task builds its own quantile sketches and Spark merges them, so no group is shuffled to a single task. A group
    with fewer than `min_group` rows falls back to the limits of its language, then to those of the corpus.
    """

    def iqr_bounds(name: str, rule: Rule) -> Column:
        quartiles = percentile_approx(name, [0.25, 0.75], _SKETCH_ACCURACY)
        tolerance = spreads * greatest(quartiles[1] - quartiles[0], lit(rule.margin))
        return struct(
            (quartiles[0] - tolerance).alias("low"),
            (quartiles[1] + tolerance).alias("high"),
        ).alias(name)

    def rule_limits(name: str, rule: Rule) -> Column:
        inliers = expr(
            f"IF({name} BETWEEN screen.{name}.low AND screen.{name}.high, {name}, NULL)"
        )
        quantiles = percentile_approx(
            inliers, [_TAIL_FRACTION, 0.5, 1 - _TAIL_FRACTION], _SKETCH_ACCURACY
        )
        low = (
            2 * quantiles[0] - quantiles[1] - rule.margin
            if rule.can_be_too_low
            else lit(float("-inf"))
        )
        return struct(
            low.alias("low"),
            (2 * quantiles[2] - quantiles[1] + rule.margin).alias("high"),
        ).alias(name)

    metric_exprs = {name: rule.measure for name, rule in rules.items()}
    metrics = signals.select(*named_exprs(scope=f"explode({_SCOPES})", **metric_exprs))
    inlier_bounds = settle(
        metrics.groupBy("scope").agg(
            struct(*starmap(iqr_bounds, rules.items())).alias("screen")
        )
    )
    has_enough_rows = expr(f"count(*) >= {min_group:d} OR scope.level = 'corpus'")
    limits = when(has_enough_rows, struct(*starmap(rule_limits, rules.items()))).alias(
        "limits"
    )
    scope_limits = settle(
        skew_safe_join(metrics, inlier_bounds, ["scope"])
        .groupBy("scope")
        .agg(limits)
        .select("scope.*", "limits")
    )
    language_limits = scope_limits.filter("level = 'language'").selectExpr(
        "lang", "limits AS language_limits"
    )
    corpus_limits = scope_limits.filter("level = 'corpus'").select("limits").scalar()
    group_limits = skew_safe_join(
        scope_limits.filter("level = 'group'"), language_limits, ["lang"]
    )
    return group_limits.select(
        "lang",
        "source",
        coalesce("limits", "language_limits", corpus_limits).alias("limits"),
    )


def evaluate_documents(
    docs: DataFrame,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    rules: Mapping[str, Rule] = RULES,
    spreads: float = 3.0,
    min_group: int = 30,
) -> DataFrame:
    """Return the `compute_signals` output for every row, plus `base_failed`, `failed_rules` and the `kept` flag.

    A document fails the base check if it has fewer than `min_words` words, or more than `max_repeated_percent`
    of them in repeated trigrams. The remaining documents are used to fit the limits and are then checked against
    them. Limits are inclusive.

    Null and empty texts have no words and fail. A null language or source forms its own group. Rows are
    evaluated and counted individually, even if their ids are null or duplicated. Extra columns are ignored, and
    empty input gives empty output.
    """
    base_failed = f"n_words < {max(min_words, 1):d} OR 100 * n_repeat_words > {max_repeated_percent:d} * n_words"
    signals = settle(compute_signals(docs)).withColumn("base_failed", expr(base_failed))
    limits = fit_limits(signals.filter("NOT base_failed"), rules, spreads, min_group)
    violations = (
        expr(
            f"IF({rule.measure} NOT BETWEEN limits.{name}.low AND limits.{name}.high, '{name}', NULL)"
        )
        for name, rule in rules.items()
    )
    failed_rules = when(col("base_failed"), array()).otherwise(
        array_compact(array(*violations))
    )
    evaluated = skew_safe_join(signals, limits, ["lang", "source"], "left").withColumn(
        "failed_rules", failed_rules
    )
    return evaluated.withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    ).drop("limits")


def filter_passing_documents(docs: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Return the rows of `docs` that passed `evaluate_documents`, unchanged."""
    key_col = unique_column_name(docs, "kept_row")
    passing_keys = evaluations.filter("kept").select(
        struct("doc_id", "lang", "source", "text_hash").alias(key_col)
    )
    join_key = struct("doc_id", "lang", "source", xxhash64("text").alias("text_hash"))
    return docs.join(passing_keys, join_key == col(key_col), "left_semi")
