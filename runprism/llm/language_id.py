"""Language identification by cross-parsing entropy.

Each language is modelled as a suffix automaton over a text sample. Encoding a phrase from an n-byte sample takes
log n bits, so the phrase count times log n estimates a text's encoding cost. The lowest-cost language is predicted.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
)

from runprism.llm.batches import map_texts
from runprism.llm.frames import deterministic_rand, settle, expand_struct
from runprism.llm.ragged import unpack
from runprism.llm.suffix_automaton import EDGE_DTYPE, Lanes, build_edges
from runprism.operators.ranking import top_rows

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PASSAGE_CHARS = 128
_SLICE_BYTES = 8 << 20
# Phrases are not independent evidence, so scores discount cost differences by this factor.
_EVIDENCE_WEIGHT = 0.1
# Map every ASCII byte except lowercase letters to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).islower() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    name: str
    sample_bytes: int
    edges: np.ndarray


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse each run of ASCII digits, punctuation and whitespace into one space."""
    data, bounds = unpack(pc.utf8_lower(texts))
    data = _BYTE_NORMALIZATION_TABLE[data]
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == 0x20) & (data[:-1] == 0x20)
    is_extra_space[bounds] = False
    return data[~is_extra_space[:-1]], bounds - np.searchsorted(
        np.flatnonzero(is_extra_space), bounds
    )


def _build_automaton(passages: pa.Table) -> pa.Table:
    sample, _ = _normalize_texts(passages.sort_by("row_no")["passage"])
    edges = build_edges(sample.tobytes())
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "sample_bytes": [len(sample)],
            "edges": [edges.tobytes()],
        }
    )


def train_language_models(
    labelled_docs: DataFrame,
    sample_texts: int = 512,
    sample_chars: int = 65_536,
    model_chars: int = 200 * 65_536,
) -> list[LanguageModel]:
    """Train one model per `lang` on its `text`, sorted by name. Rows with no language or no letters are ignored.

    Model size is bounded: each language uses at most `sample_chars` characters, in passages sampled from anywhere
    in about `sample_texts` distinct texts. If the total would exceed `model_chars`, that budget is split evenly.
    Raises ValueError if this leaves less than one passage per language (over 102,400 labels by default).
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    sampling_rates = settle(
        valid_docs.groupBy("lang").agg(
            (sample_texts / approx_count_distinct("text")).alias("rate")
        )
    )
    if (
        chars_per_language := model_chars // max(sampling_rates.count(), 1)
    ) < _PASSAGE_CHARS:
        raise ValueError(
            f"the labels name more than {model_chars // _PASSAGE_CHARS} languages"
        )
    sample_chars = min(sample_chars, chars_per_language)
    texts = (
        valid_docs.join(broadcast(sampling_rates), "lang")
        .filter(deterministic_rand("text") < col("rate"))
        .distinct()
    )
    passage = explode(
        regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    )
    passages = (
        texts.select("lang", passage.alias("passage"))
        .filter(col("passage").rlike(_LETTER))
        .distinct()
    )
    sample = top_rows(
        passages,
        ["lang"],
        "xxhash64(passage), passage",
        max(1, sample_chars // _PASSAGE_CHARS),
    )
    automata = sample.groupBy("lang").applyInArrow(
        _build_automaton, "lang string, sample_bytes bigint, edges binary"
    )
    return [
        LanguageModel(name, size, np.frombuffer(edges, EDGE_DTYPE))
        for name, size, edges in sorted(automata.collect())
    ]


def _identify_slice(texts: pa.Array, languages: list[LanguageModel]) -> pa.StructArray:
    best_index = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    if languages:
        lanes = Lanes.of(*_normalize_texts(texts))
        max_logit = np.full(len(texts), -np.inf)
        normalizer = np.zeros(len(texts))
        for index, model in enumerate(languages):
            logit = (
                -_EVIDENCE_WEIGHT
                * lanes.count_phrases(model.edges)
                * np.log2(model.sample_bytes + 256)
            )
            best_index[logit > max_logit] = index
            prev_max = max_logit
            max_logit = np.maximum(max_logit, logit)
            normalizer = normalizer * np.exp2(prev_max - max_logit) + np.exp2(
                logit - max_logit
            )
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_index[~has_letter] = len(languages)
        score = has_letter / normalizer
    names = pa.array([*(model.name for model in languages), UNDETERMINED])
    return pa.StructArray.from_arrays(
        [names.take(best_index), score], ["lang_pred", "score"]
    )


def identify_languages(docs: DataFrame, languages: list[LanguageModel]) -> DataFrame:
    """Add `lang_pred`, predicted from the full `text` only, and `score`, its probability (0 to 1) among `languages`.

    Texts that are null or have no letters get `und` with a score of 0, as do all texts if `languages` is empty.
    Ties go to the first language. Rows are scored independently: duplicates are kept and empty input gives empty output.
    """
    prediction = map_texts(
        partial(_identify_slice, languages=languages),
        "lang_pred string, score double",
        _SLICE_BYTES,
    )
    return expand_struct(docs, prediction)
