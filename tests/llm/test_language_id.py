import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from runprism.llm import queries
from runprism.llm.language_id import identify_languages, train_language_models
from runprism.llm.ragged import unpack
from runprism.llm.suffix_automaton import LANE_BYTES, Lanes, build_edges
from runprism.llm.tables import read_table
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta re mi so lu na",
    "bb": "sch ung kei zu ber ö",
    "cc": "да не по ст ра ко",
}


def longest_match_phrases(text: bytes, sample: bytes) -> int:
    n_phrases = 0
    while text:
        text = text[
            max(
                size
                for size in range(1, len(text) + 1)
                if size == 1 or text[:size] in sample
            ) :
        ]
        n_phrases += 1
    return n_phrases


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(5)
    langs = ["aa"] * 60 + ["bb", "cc"] * 3
    rows = [
        (doc_id, prose(rng, 80, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(langs)
    ]
    edge_case_rows = [
        (None, None, "dd"),
        (1, "123", "ee"),
        (2, "unlabelled", None),
        rows[0],
    ]
    return train_language_models(
        with_conflicting_columns(make_documents_df(spark, rows + edge_case_rows))
    )


@pytest.mark.parametrize("seed", range(5))
def test_phrase_counts_equal_greedy_longest_match_parse(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc", k=10 + 100 * seed))
    texts = [
        b"",
        sample,
        *(
            bytes(rng.choices(b"aabbcd", k=size))
            for size in (1, 9, LANE_BYTES, LANE_BYTES + 1, 900)
        ),
    ]
    phrase_counts = Lanes.of(*unpack(pa.array(texts))).count_phrases(
        build_edges(sample)
    )
    assert phrase_counts.tolist() == [
        longest_match_phrases(text, sample) for text in texts
    ]


def test_match_crosses_lane_boundaries_but_not_text_boundaries():
    sample = bytes(random.Random(1).choices(b"abc", k=5 * LANE_BYTES))
    texts = [sample, sample[:LANE_BYTES], b"", sample[LANE_BYTES:], sample * 2, b""]
    phrase_counts = Lanes.of(*unpack(pa.array(texts))).count_phrases(
        build_edges(sample)
    )
    assert phrase_counts.tolist() == [1, 1, 0, 1, 2, 0]


@pytest.mark.parametrize(
    "longest", [3, 7, LANE_BYTES - 1, LANE_BYTES + 1, 3 * LANE_BYTES]
)
def test_periodic_text_phrase_counts_are_exact_across_lanes(longest):
    sizes = [LANE_BYTES + 1, 2 * LANE_BYTES, 100_000, 1000]
    lanes = Lanes.of(*unpack(pa.array([b"a" * size for size in sizes])))
    assert lanes.count_phrases(build_edges(b"a" * longest)).tolist() == [
        -(-size // longest) for size in sizes
    ]


def test_identifies_all_languages_despite_class_imbalance(spark, languages):
    rng = random.Random(6)
    expected_langs = list(SYLLABLES) * 10
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, prose(rng, 12, SYLLABLES[lang]).upper())
            for doc_id, lang in enumerate(expected_langs)
        ],
    )
    assert [model.name for model in languages] == list(SYLLABLES)
    assert collect_by_id(
        identify_languages(docs_df, languages).filter("score > 0.9"), "lang_pred"
    ) == dict(enumerate(expected_langs))


def test_prediction_uses_full_text_of_long_document(spark, languages):
    rng = random.Random(7)
    text = prose(rng, 50_000, SYLLABLES["aa"]) + prose(rng, 200_000, SYLLABLES["bb"])
    assert collect_by_id(
        identify_languages(make_documents_df(spark, [(1, text)]), languages),
        "lang_pred",
    ) == {1: "bb"}


def test_texts_without_letters_are_undetermined_and_duplicate_rows_are_preserved(
    spark, languages
):
    rows = [
        (1, None),
        (1, None),
        (None, "", None, None),
        (2, " \n"),
        (3, "12 + 34 € 🙂"),
    ]
    result_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), languages
    )
    assert [(row.lang_pred, row.score, row.fields) for row in result_df.collect()] == [
        ("und", 0.0, "extra")
    ] * 5


def test_ties_are_broken_alphabetically(spark):
    docs_df = make_documents_df(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    predictions_df = identify_languages(docs_df, train_language_models(docs_df))
    assert collect_by_id(predictions_df, "lang_pred", "score") == {
        1: ("aa", 0.5),
        2: ("aa", 0.5),
    }


def test_handles_empty_input_and_empty_model_list(spark, languages):
    assert train_language_models(make_documents_df(spark, [])) == []
    assert identify_languages(make_documents_df(spark, []), languages).collect() == []
    assert collect_by_id(
        identify_languages(make_documents_df(spark, [(1, "words")]), []), "lang_pred"
    ) == {1: "und"}


def test_model_size_is_bounded(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, prose(random.Random(doc_id), 500), f"l{doc_id % 3}")
            for doc_id in range(30)
        ],
    )
    assert all(
        0 < model.sample_bytes <= 1024
        for model in train_language_models(docs_df, sample_chars=1024)
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_language_models(docs_df, model_chars=256)


def test_matches_reference_cross_parse_with_hundreds_of_languages(spark):
    rng = random.Random(8)
    samples = {
        f"l{i:03}": "".join(rng.choices(rng.sample("abcdefghijklmnop", 5), k=90))
        for i in range(250)
    }
    models = train_language_models(
        make_documents_df(spark, [(0, text, lang) for lang, text in samples.items()])
    )
    texts = [
        sample[20:60] + rng.choice(list(samples.values()))[:15]
        for sample in list(samples.values())[::25]
    ]
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, enumerate(texts)), models),
        "lang_pred",
        "score",
    )
    for doc_id, text in enumerate(texts):
        phrase_counts = {
            lang: longest_match_phrases(text.encode(), sample.encode())
            for lang, sample in samples.items()
        }
        normalizer = sum(
            (90 + 256) ** (0.1 * (min(phrase_counts.values()) - count))
            for count in phrase_counts.values()
        )
        assert predictions[doc_id] == (
            min(phrase_counts, key=phrase_counts.get),
            pytest.approx(1 / normalizer),
        )


def test_held_out_accuracy(spark, sample):
    predictions_df = queries.document_languages(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(expr("avg(int(lang_pred = lang))"))
        .first()[0]
        > 0.97
    )
