import random
from collections import Counter

import pytest

import corpus_pipeline
from runprism.llm import bpe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(17)
    texts = {doc_id: prose(rng, 150) for doc_id in range(140)}
    boilerplate = "\nAll rights are reserved by nobody."
    texts[1] += boilerplate
    near_duplicate = texts[2].replace("\n", " ") + " tare"
    injected_texts = {
        200: "12345 !!!",
        201: texts[0],
        202: near_duplicate,
        203: prose(rng, 90) + boilerplate,
    }
    rows = [
        (doc_id, text, "en", "hot" if 20 <= doc_id < 140 else "rare")
        for doc_id, text in (texts | injected_texts).items()
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    result_df = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)), bpe.read_vocabulary()
    )
    decoded_by_id = collect_by_id(result_df.filter("source = 'rare'"), "decoded")
    assert set(decoded_by_id) == {*range(20), 203}
    assert (
        decoded_by_id[1] == texts[1].encode()
        and decoded_by_id[203] == injected_texts[203].removesuffix(boilerplate).encode()
    )
    assert 60 < result_df.filter("source = 'hot'").count() < 120
    assert result_df.filter("NOT round_trips OR n_tokens != size(token_ids)").isEmpty()


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [None, 4, 6, 7, 20, 20, 21]),
        ("line_dedup", [None, *range(8), 20]),
        ("jaccard_near_duplicates", [None, *range(8), 20]),
        ("source_mixing", [None, *range(8), 20, 20, 21]),
        ("byte_bpe", [None, *range(8), 20, 20, 21]),
    ],
)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, name, kept_ids
):
    long_text = prose(random.Random(18), 100_000).replace("\n", " ")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text, None, None),
        (20, long_text, None, None),
        (21, long_text, "en", "books"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "no id", "en", None)])
    )
    result_df = STAGES[name](spark, docs_df, "unused")
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept_ids)
    assert name == "byte_bpe" or result_df.dtypes == make_documents_df(spark, []).dtypes
    assert STAGES[name](spark, make_documents_df(spark, []), "unused").collect() == []


def test_language_id_retains_unlabelled_documents(spark):
    assert (
        STAGES["language_id"](
            spark, make_documents_df(spark, [(1, "some text", None)]), "unused"
        ).count()
        == 1
    )
