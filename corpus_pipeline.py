"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage takes `(spark, docs, sf_dir)`, and its output is written to Parquet before the next stage reads it, so
losing an executor recomputes at most part of one stage. All stages but the last return only the columns of the
documents table. Texts are never truncated, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from runprism.llm import bpe
from runprism.llm.frames import settle
from runprism.llm.jaccard_join import drop_near_duplicates
from runprism.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_models,
)
from runprism.llm.line_dedup import drop_repeated_lines
from runprism.llm.mixing import mix_sources
from runprism.llm.tables import read_table
from runprism.llm.words import WHITE_SPACE
from runprism.operators.fence import optimizer_barrier

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# The predicted language must be at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low-confidence language prediction, and fill in null `lang` values.

    Language models are trained on the labelled documents. If there are none, all documents are kept.
    Null and empty texts have no letters, and long texts are scored in full. Ties are broken by language name.
    Duplicate rows get the same prediction and are not deduplicated.
    """
    docs = docs.select(COLUMNS)
    if not (language_models := train_language_models(docs)):
        return docs
    is_confident = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    accepted = identify_languages(docs, language_models).filter(is_confident)
    return accepted.withColumn("lang", coalesce("lang", "lang_pred")).select(COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents that become blank as a result.

    Null and empty texts are unchanged, and long texts are scanned in full. Rows are deduplicated by id, keeping the
    text that sorts last, so document order has no ties. Rows with a null id pass through unchanged.
    """
    cleaned = optimizer_barrier(drop_repeated_lines(docs.select(COLUMNS)))
    remaining = cleaned.filter(
        (col("n_dropped") == 0) | col("text").rlike(f"[^{WHITE_SPACE}]")
    )
    return remaining.withColumn("n_chars", length("text").cast("bigint")).select(
        COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Long texts are compared in full. Rows with a null id, a null text or no words never match and are kept.
    Rows are also deduplicated by id, keeping the text that sorts last.
    """
    return drop_near_duplicates(docs.select(COLUMNS), width=5, threshold=0.8)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample each source to its target weight and sort by stream position, so every output file is balanced.

    Null is treated as its own source. Every row counts as one document, including duplicates and rows with null,
    empty or long text. Ties between blocks with the same deadline are broken by source name, ascending.
    """
    selected = settle(
        mix_sources(docs.select(COLUMNS))
        .filter("selected")
        .select(*COLUMNS, "position")
    )
    return selected.orderBy("position").select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids`. `round_trips` is true if they decode back to the original text.

    Null is treated as empty, long texts are encoded in full, and duplicate rows are preserved. If a pair occurs more
    than once in a word, the leftmost occurrence is merged first.
    """
    return bpe.encode(
        docs.select(COLUMNS), bpe.read_vocabulary(), decode_again=True
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_near_duplicates", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in the directory `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
