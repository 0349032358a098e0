"""Quality classifier that scores documents with gradient-boosted trees trained on text statistics."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from runprism.llm.batches import map_texts
from runprism.llm.boosting import BoostingParams, Forest, fit_forest
from runprism.llm.frames import deterministic_rand, expand_struct
from runprism.llm.ragged import pack, unpack
from runprism.llm.text_statistics import STATISTIC_NAMES, text_statistics

_DEFAULT_SETTINGS = BoostingParams()


def _packed_statistics(texts: pa.Array) -> pa.BinaryArray:
    return pack(
        text_statistics(texts).ravel(), np.arange(len(texts) + 1) * len(STATISTIC_NAMES)
    )


def _predict_scores(texts: pa.Array, forest: Forest) -> pa.Array:
    return pa.array(forest.probabilities(text_statistics(texts)))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = _DEFAULT_SETTINGS,
) -> Forest:
    """Train a classifier for `labels.quality` (0 or 1) on the `text` of at most `max_examples` labelled documents.

    Spark samples the examples by `doc_id` and computes the text statistics used as features.
    Other label values and labels with no matching document are ignored. Duplicate rows count once, and conflicting
    labels are both kept. With no training examples, every score is 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )
    sampled = valid_labels.filter(
        deterministic_rand("doc_id") * valid_labels.count() < max_examples
    ).distinct()
    sampled = sampled.orderBy(deterministic_rand("doc_id"), "doc_id", "quality").limit(
        max_examples
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    featurized = labelled.select(
        "doc_id", "quality", map_texts(_packed_statistics, "binary").alias("statistics")
    )
    examples = (
        featurized.distinct().orderBy(*featurized.columns).limit(max_examples).toArrow()
    )
    features, _ = unpack(examples["statistics"], np.float64)
    return fit_forest(
        features.reshape(-1, len(STATISTIC_NAMES)),
        examples["quality"].to_numpy(),
        params,
    )


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add a `score` column with the probability of label 1, predicted from the full `text` only.

    Null text is scored as an empty string. A feature equal to a split threshold takes the lower branch, and identical
    texts get identical scores. Rows are scored independently: duplicates are preserved and empty input gives empty output.
    """
    return expand_struct(
        docs,
        struct(
            map_texts(partial(_predict_scores, forest=forest), "double").alias("score")
        ),
    )
