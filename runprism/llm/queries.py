"""Queries that run each corpus operator on a full table in a corpus folder, reporting transformed text as digests."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    replace,
    sha2,
)

from runprism.llm import bpe
from runprism.llm.byte_tokenizers import TokenizerFile
from runprism.llm.conversation_repair import audit_conversations
from runprism.llm.decontamination import find_contamination
from runprism.llm.html_extraction import extract_main_text
from runprism.llm.jaccard_join import JaccardJoin
from runprism.llm.language_id import identify_languages, train_language_models
from runprism.llm.line_dedup import drop_repeated_lines
from runprism.llm.mixing import mix_sources
from runprism.llm.quality_classifier import train_quality_classifier, score_quality
from runprism.llm.quality_rules import evaluate_documents
from runprism.llm.substring_dedup import drop_repeated_passages
from runprism.llm.tables import read_table
from runprism.llm.token_alignment import TokenAlignment
from runprism.llm.vector_search import quantize, top_matches


def _is_held_out(folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds == fold).alias("held_out")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def tokenize_documents(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE; return its token count and digests of the ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    vocabulary = bpe.read_vocabulary(rank_file)
    return bpe.encode(docs, vocabulary, packed=True, decode_again=True).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicate_lines(
    spark: SparkSession, folder: str, min_chars: int = 10
) -> DataFrame:
    """Return the number of duplicate lines dropped from each document and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(
        read_table(spark, folder, "documents"), min_chars
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text")).alias("kept_sha256")
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours by inner product for each vector whose id is divisible by `query_every`."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_matches(vectors, vectors.filter(col("vec_id") % query_every == 0), k)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(folds=5, fold=0)
    models = train_language_models(docs.filter(~held_out))
    return identify_languages(docs, models).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mixture(
    spark: SparkSession, folder: str, block_size: int = 4, seed: int = 0
) -> DataFrame:
    """Return each document's position in an evenly interleaved training stream that downweights dominant sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, block_size=block_size, seed=seed).drop("text")


def quality_scores(
    spark: SparkSession, folder: str, min_score: float = 0.7
) -> DataFrame:
    """Predict each document's quality, holding out a quarter of the labels from training for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    forest = train_quality_classifier(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return score_quality(docs, forest).select("doc_id", held_out, "score", predicted)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether they are within the limits for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluations = evaluate_documents(read_table(spark, folder, "documents"))
    return evaluations.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("reasons")
    )


def near_duplicate_groups(
    spark: SparkSession, folder: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document id."""
    return JaccardJoin.of(
        read_table(spark, folder, "documents"), width, threshold
    ).components()


def deduplicate_passages(
    spark: SparkSession, folder: str, min_words: int = 50
) -> DataFrame:
    """Drop duplicate passages and return each document's removed word count and a digest of the remaining words."""
    deduplicated = drop_repeated_passages(
        read_table(spark, folder, "documents"), min_words
    )
    # Running a regex on every text would cost as much as finding the anchors, and few texts need it.
    normalized = reduce(
        lambda text, char: replace(text, lit(char), lit(" ")), "\t\n\v\f\r", col("text")
    )
    single_spaced = expr(
        "trim(IF(contains(text, '  '), regexp_replace(text, ' +', ' '), text))"
    )
    deduplicated = deduplicated.withColumn("text", normalized)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's faults, the minimum-cost edits that make roles alternate, and a digest of the result."""
    return audit_conversations(read_table(spark, folder, "conversations"))


def benchmark_contamination(
    spark: SparkSession, folder: str, window: int = 10
) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item ids."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(docs, benchmark, window).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def tokenizer_alignment(
    spark: SparkSession,
    folder: str,
    a_file: str = "byte_bpe_50k.json",
    b_file: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align two tokenizations of each document; return counts, link frequency statistics and a digest of the groups."""
    files = TokenizerFile.read(a_file), TokenizerFile.read(b_file)
    alignment = TokenAlignment.of(read_table(spark, folder, "documents"), *files)
    groups = alignment.groups().selectExpr(
        "row_id",
        "n_a",
        "n_b",
        "n_groups",
        "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
    )
    columns = [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    return alignment.agreement().join(groups, "row_id").select(columns)
